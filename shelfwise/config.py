"""Business rules for item selection, pricing and purchasing."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date

# Jobs never read the system clock, so reruns are deterministic. This date is used when the caller
# does not provide one.
DEFAULT_RUN_DATE = date(2024, 9, 16)


@dataclass(frozen=True)
class Rules:
    """Purchasing rules. All string matching is case-sensitive.

    Attributes:
        family_prefix: Item number prefix of the product family that the buyer manages.
        unlisted_prefixes: Prefixes of items excluded from the stock list, and thus from the plan.
        unplanned_prefixes: Prefixes of items that stay on the stock list but are not reordered.
        price_pattern: Regex that extracts the wholesale price from a free-text price.
        bale_factor: Unit price for a full bale, as a fraction of the wholesale price.
        full_price_items: Regex for item numbers excluded from the bale discount.
        full_price_names: Regex for item names excluded from the bale discount.
        cover_months: Months of average demand that one reorder covers.
        quote_preamble_rows: Number of sheet rows before the first section of a quote report.
        repeated_order_lines: How the report handles multiple lines for the same item and order
            number: ``sum`` them, or ``fanout`` into one row per distinct quantity.
        repeated_quote_lines: How repeated quote lines are aggregated: ``mean`` or ``sum``.
        date_formats: Spark datetime patterns for manually entered workbook dates, tried after ISO.
        control_sheet: Name of the sheet containing the period, selected orders or rejects.
        on_unreadable: How the report handles an unreadable raw page, file or row:
            ``fail``, or ``quarantine`` it and continue.
    """

    family_prefix: str = "23-"
    unlisted_prefixes: tuple[str, ...] = ("23-X",)
    unplanned_prefixes: tuple[str, ...] = ("23-x", "x")
    price_pattern: str = "0|[0-9]{1,5}[.]?[0-9]{1,5}"
    bale_factor: float = 0.75
    full_price_items: str = "PACK P|PACK S"
    full_price_names: str = "Stand"
    cover_months: int = 3
    quote_preamble_rows: int = 11
    repeated_order_lines: str = "sum"
    repeated_quote_lines: str = "mean"
    date_formats: tuple[str, ...] = ()
    control_sheet: str = "Sheet1"
    on_unreadable: str = "fail"

    def __post_init__(self) -> None:
        if self.on_unreadable not in ("fail", "quarantine"):
            raise ValueError(
                f"on_unreadable is 'fail' or 'quarantine', not {self.on_unreadable!r}"
            )

    @classmethod
    def from_mapping(cls, settings: Mapping[str, object]) -> "Rules":
        """Validate settings from a config file and apply them over the defaults."""
        defaults, overrides = asdict(cls()), {}
        for name, value in settings.items():
            if name not in defaults:
                raise ValueError(
                    f"Unknown rule {name!r}; the rules are {', '.join(defaults)}"
                )
            overrides[name] = tuple(value) if isinstance(value, list) else value
            if not isinstance(overrides[name], type(defaults[name])):
                raise ValueError(f"Rule {name!r} needs a value like {defaults[name]!r}")
        return cls(**overrides)


DEFAULT_RULES = Rules()
