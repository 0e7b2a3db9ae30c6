"""Visitor analytics and attendance prediction, using only anonymized IDs."""
