"""Generate deliberately corrupted copies of the input tables for fuzz testing.

Only the loaders' invariants are preserved: IDs and load timestamps are non-null, and rows with the
same ID and load timestamp are exact duplicates.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from gatetally.tables import raw
from tests.builders import INPUT_TABLES, append_input_file

NON_NULL_COLUMNS = {
    *"ingested_at received_at fetched_at pulled_at range_start range_end batch_id".split(),
    *"feed report property_id source_sheet line_no".split(),
}
EDGE_CASE_VALUES = {
    str: [
        "",
        " ",
        "null",
        "(none)",
        "DIRECT",
        "Other",
        "dist_1",
        'a,"b"\r\n',
        "\xa0ß😀",
    ],
    float: [0.0, -7.25, 0.005],
    list: [[]],
}


def write_fuzzed_tables(data_dir: str, output_dir: Path, seed: int = 1) -> str:
    """Write shuffled copies of the tables with nulls, edge cases, extra versions and duplicates."""
    rng = random.Random(seed)
    for spec in INPUT_TABLES:
        rows = pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()
        if spec in raw.FEED_TABLES:
            versions = enumerate(rows + rng.sample(rows, len(rows) // 5))
            rows = [
                r | {"ingested_at": r["ingested_at"] + timedelta(0, 0, n)}
                for n, r in versions
            ]
        protected_columns = NON_NULL_COLUMNS | {spec.columns[0]}
        rows = [
            {
                name: v if name in protected_columns else _fuzz_cell(name, v, rng)
                for name, v in row.items()
            }
            for row in rows
        ]
        if spec in raw.FEED_TABLES:
            rows += rows[::7]
        append_input_file(output_dir, spec, rng.sample(rows, len(rows)))
    return str(output_dir)


def _fuzz_cell(column: str, value: object, rng: random.Random) -> object:
    if column not in ("body", "tickets_json", "line"):
        return _fuzz_value(value, rng)
    try:
        document = json.loads(value)
    except (TypeError, ValueError):
        return value
    fuzzed_json = json.dumps(_fuzz_nested_values(document, rng))
    return fuzzed_json[:-1] if rng.random() < 0.03 else fuzzed_json


def _fuzz_value(value: object, rng: random.Random) -> object:
    draw = rng.random()
    is_timestamp = isinstance(value, str) and value.endswith("Z")
    if draw < 0.07:
        return None
    if draw < 0.12 and type(value) in EDGE_CASE_VALUES and not is_timestamp:
        return rng.choice(EDGE_CASE_VALUES[type(value)])
    return _fuzz_nested_values(value, rng)


def _fuzz_nested_values(value: object, rng: random.Random) -> object:
    if isinstance(value, list):
        return [_fuzz_nested_values(element, rng) for element in value]
    if isinstance(value, dict):
        return {
            name: _fuzz_value(v, rng)
            for name, v in value.items()
            if rng.random() > 0.04
        }
    return value
