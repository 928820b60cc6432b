"""Study configuration: years, countries, trade data filters, indicators and gravity variables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

ALL = ("all",)
DEFAULT_YEARS = tuple(range(2012, 2024))

# Partner code for a reporter's world total.
WORLD_CODE = "W00"

GDP = "NY.GDP.MKTP.CD"
GDP_CONSTANT_PRICES = "NY.GDP.MKTP.KD"
POPULATION = "SP.POP.TOTL"

# Series codes for GDP at current and constant prices, GDP per capita, inflation, population, and the shares of
# manufacturing, agricultural land, exports and imports.
DEFAULT_SERIES = (
    GDP,
    GDP_CONSTANT_PRICES,
    "NY.GDP.PCAP.KD",
    "FP.CPI.TOTL.ZG",
    POPULATION,
    "NV.IND.MANF.ZS",
    "AG.LND.AGRI.ZS",
    "NE.EXP.GNFS.ZS",
    "NE.IMP.GNFS.ZS",
)

# Distance, shared border and shared official language.
DEFAULT_GRAVITY_VARIABLES = ("distw_harmonic", "contig", "comlang_off")

Choice = str | Sequence[str] | None


def is_wildcard(entries: Iterable[str | None]) -> bool:
    """Check whether the only entry is ``"all"``. The match is case-sensitive."""
    return tuple(entries) == ALL


def deduplicate_entries(entries: Iterable[Any]) -> list[Any]:
    """Drop nulls and duplicates from a user-supplied list, preserving first-occurrence order."""
    return list(dict.fromkeys(entry for entry in entries if entry is not None))


@dataclass(frozen=True)
class TradeSlice:
    """Filters for the trade data, which repeats the same trade across aggregation levels and breakdowns.

    Each field is a code, several codes, or ``None`` for no filter. The defaults select annual imports of
    goods by chapter, aggregated over second partners, customs procedures and modes of transport. ``cmd_level`` is
    either ``AGn`` for all products with n-digit codes, or a product code.
    """

    cmd_level: Choice = "AG2"
    flow_code: Choice = "M"
    type_code: Choice = "C"
    freq_code: Choice = "A"
    cl_code: Choice = "HS"
    partner2_code: Choice = "0"
    customs_code: Choice = "C00"
    mot_code: Choice = "0"


@dataclass(frozen=True)
class Study:
    """Configuration for a single study run.

    Attributes:
        years: The years to load.
        reporters: Case-insensitive three-letter codes, or ``ALL``.
        partners: Three-letter codes exactly as they appear in the trade data, or ``ALL``.
        series: The indicator series to join for both reporter and partner.
        gravity_variables: The country-pair variables to join, or ``ALL``.
        trade_slice: The product level, flow and breakdown to load.
        use_codes: Name indicator columns by series code instead of by catalog label.
        merge_data: Build the panel and its report in addition to saving the inputs.
        max_records: Keep at most this many rows per year and reporter; ``None`` keeps all.
        file_format: The format of all outputs, ``"parquet"`` or ``"csv"``.
    """

    years: Sequence[int] = DEFAULT_YEARS
    reporters: Sequence[str] = ALL
    partners: Sequence[str] = ALL
    series: Sequence[str] = DEFAULT_SERIES
    gravity_variables: Sequence[str] = DEFAULT_GRAVITY_VARIABLES
    trade_slice: TradeSlice = TradeSlice()
    use_codes: bool = False
    merge_data: bool = True
    max_records: int | None = None
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        for name in ("years", "reporters", "partners", "series", "gravity_variables"):
            entries = getattr(self, name)
            if isinstance(entries, str) or not isinstance(entries, Sequence):
                raise ValueError(f"{name} must be a list, not {entries!r}")
        if self.file_format not in ("parquet", "csv"):
            raise ValueError(
                f"file_format must be 'parquet' or 'csv', not {self.file_format!r}"
            )
        if self.max_records is not None and self.max_records < 1:
            raise ValueError("max_records must be positive, or None to keep every row")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> "Study":
        """Build a study from parsed JSON, where ``trade_slice`` is a nested object."""
        return cls(
            **{**settings, "trade_slice": TradeSlice(**settings.get("trade_slice", {}))}
        )
