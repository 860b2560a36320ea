"""Names and key constraints of the four raw real-estate tables."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

OWNERS = "estate_owners"
PROPERTIES = "estate_properties"
PRICES = "price_history"
TRANSACTIONS = "estate_transactions"
TABLES = (OWNERS, PROPERTIES, PRICES, TRANSACTIONS)

# Each table's first column is its primary key. These natural keys also uniquely identify a row.
NATURAL_KEYS = {
    OWNERS: {"passport": ["passport_series", "passport_number"]},
    PROPERTIES: {"cadastral": ["cadastral_number"]},
}
FOREIGN_KEYS = {
    PRICES: {"property_id": PROPERTIES},
    TRANSACTIONS: {"property_id": PROPERTIES, "seller_id": OWNERS, "buyer_id": OWNERS},
}


@dataclass(frozen=True)
class FileNames:
    """Overrides that map tables to external file names (without ``.csv``) and columns to headers."""

    files: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> FileNames:
        """Return ``EXCHANGE_NAMES`` for "exchange"; otherwise parse the two mappings from JSON."""
        return EXCHANGE_NAMES if text == "exchange" else cls(**json.loads(text))

    def file_of(self, table: str) -> str:
        """Return the file name for a table, defaulting to the table name."""
        return self.files.get(table, table)


OWN_NAMES = FileNames()
EXCHANGE_NAMES = FileNames(
    files={OWNERS: "owners", PROPERTIES: "properties", TRANSACTIONS: "transactions"},
    headers={"deal_date": "date", "floor_no": "floor"},
)
