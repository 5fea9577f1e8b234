"""Reading, validating, landing, publishing and exporting tables."""
from ledgerlens.sources.tables import (
    SchemaMismatch,
    current_version,
    fingerprint,
    layer_path,
    new_version,
    read_validated,
    write_layer,
)

__all__ = [
    "SchemaMismatch",
    "current_version",
    "fingerprint",
    "layer_path",
    "new_version",
    "read_validated",
    "write_layer",
]
