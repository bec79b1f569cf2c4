"""Servicing feed processing: full-record loan upserts that may arrive late, duplicated or amended."""
