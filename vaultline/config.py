"""Vault-wide settings.

One frozen object carries every constant that must agree between staging,
the loaders and the business views: the names of the two metadata columns,
the ghost record's values, the hashing separators and the open end date.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class VaultConfig:
    # Metadata column names used by every stage and target.
    ldts: str = "last_updated"
    source: str = "dv_source"
    # Ghost record: 16 zero bytes as key, the earliest load time and a fixed source.
    ghost_hk_hex: str = "0" * 32
    ghost_ts: str = "1900-01-01 00:00:00"
    ghost_source: str = "System"
    # Hashdiff separator and the token that stands for a NULL or blank value.
    concat_string: str = "||"
    null_placeholder_string: str = "^^"
    # Separator of composite business keys, and what stands for a NULL field in their hash.
    key_separator: str = "-"
    key_null: str = ""
    # End date of an open effectivity interval.
    end_of_time: str = "9999-12-31 00:00:00"
    # Satellite loads skip staged rows not later than the newest stored row.
    high_water_mark: bool = True
    # Satellite loads fail if a batch holds several versions of one key.
    check_unique: bool = False
    # Business hubs and links may add readable (nk_) and integer (sk_) keys.
    natural_key: bool = False
    integer_key: bool = False
    # Name of the metadata column that marks deleted members and keys.
    is_deleted: str = "is_deleted"
    start_date: str = "start_date"
    end_date: str = "end_date"

    @property
    def ghost_hk(self) -> bytes:
        return bytes.fromhex(self.ghost_hk_hex)

    @property
    def natural_key_fallback(self) -> str:
        """Readable key of an empty business key: as many '0' as the hex ghost key."""
        return "0" * len(self.ghost_hk_hex)


DEFAULT = VaultConfig()
