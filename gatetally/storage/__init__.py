"""Storage layer: table specs, the warehouse directory, and CSV and JSON files."""
