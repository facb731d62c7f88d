"""Business rules for transforming orders into deals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

# Payment methods that have a dedicated amount column.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

# Maps each accepted order status to its CRM deal status.
DEAL_STATUSES = {
    "placed": "open",
    "shipped": "open",
    "completed": "won",
    "return_pending": "open",
    "returned": "deleted",
}
ORDER_STATUSES = tuple(DEAL_STATUSES)

# Deal fields sent to the CRM, in the column order of the export file.
DEAL_FIELDS = ("title", "status", "value")


@dataclass(frozen=True)
class DealRules:
    """Business rule settings for the marts. `multiplier` scales a deal's total, but not its per-method amounts."""

    methods: Sequence[str] = PAYMENT_METHODS
    statuses: Mapping[str, str] = field(default_factory=DEAL_STATUSES.copy)
    multiplier: int | Decimal = 2


DEFAULT_RULES = DealRules()


def deal_status(
    status: Column, status_map: Mapping[str, str] = DEAL_STATUSES
) -> Column:
    """Map an order status to its CRM status. Return null if there is no exact match."""
    return F.coalesce(
        *(
            F.when(status == order_status, crm_status)
            for order_status, crm_status in status_map.items()
        )
    )


def deal_title(
    last_name: Column | str = "last_name", first_name: Column | str = "first_name"
) -> Column:
    """Concatenate the last and first name with a space. Return null if either is null."""
    return F.concat(last_name, F.lit(" "), first_name)


def deal_value(total: Column, rules: DealRules = DEFAULT_RULES) -> Column:
    """Compute the deal value from the order's payment total."""
    return total * F.lit(rules.multiplier)


def method_columns(methods: Sequence[str] = PAYMENT_METHODS) -> list[str]:
    """Return the names of the per-method amount columns."""
    return [f"{method}_amount" for method in methods]


def method_sums(methods: Sequence[str] = PAYMENT_METHODS) -> list[Column]:
    """Build one conditional sum of payment amounts per payment method.

    Payments by other methods contribute 0, so a paid order shows 0 for an unused method. `pivot` would return
    null there, which is indistinguishable from a payment with a missing amount. Amounts are summed in cents
    because Spark adds integers about twice as fast as high-precision decimals.
    """
    cents = (F.col("amount") * 100).cast("bigint")
    sums = (
        F.sum(F.when(F.col("payment_method") == method, cents).otherwise(0))
        for method in methods
    )
    return [
        (total.cast("decimal(18,0)") * Decimal("0.01")).cast(MONEY).alias(name)
        for total, name in zip(sums, method_columns(methods), strict=True)
    ]


def round_to_int64(amount: Column) -> Column:
    """Round an amount to the nearest 64-bit integer, with ties rounded away from zero."""
    return F.round(amount).cast("bigint")


def as_int32(value: Column) -> Column:
    """Downcast to the CRM's 32-bit integer type, failing the job on overflow regardless of ANSI mode."""
    overflow_error = F.raise_error(
        F.concat(F.lit("deal value does not fit 32 bits: "), value.cast("string"))
    )
    return F.when(~value.between(-(2**31), 2**31 - 1), overflow_error).otherwise(
        value.cast("int")
    )


def build_payload(fields: Sequence[str] = DEAL_FIELDS) -> Column:
    """Serialize a deal as a JSON request body, preserving numeric types and null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
