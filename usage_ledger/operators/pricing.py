"""Rate card lookup and per-call cost calculation."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_ledger.functions.columns import ColumnOrName, as_column
from usage_ledger.functions.names import UNKNOWN
from usage_ledger.operators.joins import broadcast_if_small
from usage_ledger.schemas import PRICE


@dataclass(frozen=True)
class Prices:
    """Input and output prices in USD per 1,000 tokens."""

    input_per_1k: Decimal
    output_per_1k: Decimal


# The gateway's built-in pricing: list prices in USD per 1,000 input and output tokens, fallback
# prices and the default serving model for unlisted models, and each provider's model name prefixes.
LIST_PRICES = {
    "gpt-4o": ("0.00250", "0.01000"),
    "gpt-4o-mini": ("0.00015", "0.00060"),
    "gpt-4-turbo": ("0.01000", "0.03000"),
    "o1": ("0.01500", "0.06000"),
    "o1-mini": ("0.00300", "0.01200"),
    "claude-3-5-sonnet-20241022": ("0.00300", "0.01500"),
    "claude-3-5-haiku-20241022": ("0.00080", "0.00400"),
    "claude-3-opus-20240229": ("0.01500", "0.07500"),
    "claude-3-haiku-20240307": ("0.00025", "0.00125"),
    "grok-2": ("0.00200", "0.01000"),
    "grok-2-mini": ("0.00020", "0.00040"),
    "grok-beta": ("0.00500", "0.01500"),
    "llama-3.3-70b-versatile": ("0.00059", "0.00079"),
    "llama-3.1-8b-instant": ("0.00005", "0.00008"),
    "mixtral-8x7b-32768": ("0.00024", "0.00024"),
    "gemma2-9b-it": ("0.00020", "0.00020"),
}
FALLBACK_PRICES = Prices(Decimal("0.00059"), Decimal("0.00079"))
DEFAULT_MODEL = "llama-3.3-70b-versatile"
PROVIDER_PREFIXES = {
    "openai": ("gpt", "o1"),
    "anthropic": ("claude",),
    "xai": ("grok",),
    "groq": ("llama", "mixtral", "gemma"),
}


def _price_literal(amount: Decimal | str) -> Column:
    return F.lit(Decimal(amount)).cast(PRICE)


def default_rate_card(spark: SparkSession) -> DataFrame:
    """Return the built-in list prices as a DataFrame, for deployments without a custom rate card."""
    rows = [
        F.struct(
            F.lit(model).alias("model"),
            _price_literal(input_price).alias("input_per_1k"),
            _price_literal(output_price).alias("output_per_1k"),
        )
        for model, (input_price, output_price) in LIST_PRICES.items()
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


@dataclass(frozen=True)
class PreparedRateCard:
    """A rate card with a broadcast hint if it is small enough, for reuse across multiple joins."""

    table: DataFrame


Rates = DataFrame | PreparedRateCard


def prepare_rate_card(rates: Rates) -> PreparedRateCard:
    """Mark the rate card for broadcast if it is small.

    A rate card from a database or a local list has no statistics, so Spark would otherwise shuffle all calls.
    """
    if isinstance(rates, PreparedRateCard):
        return rates
    return PreparedRateCard(
        broadcast_if_small(rates.select("model", "input_per_1k", "output_per_1k"))
    )


def attach_rates(
    df: DataFrame,
    rates: Rates,
    fallback: Prices = FALLBACK_PRICES,
    model: str = "model",
) -> DataFrame:
    """Add ``listed``, ``input_per_1k`` and ``output_per_1k`` by joining on the exact model name.

    Unmatched models get the ``fallback`` prices. ``rates`` must have one row per model.
    """
    rates_df = prepare_rate_card(rates).table.select(
        F.col("model").alias("_listed_model"), "input_per_1k", "output_per_1k"
    )
    return (
        df.join(rates_df, F.col(model) == F.col("_listed_model"), "left")
        .withColumns(
            {
                "listed": F.col("_listed_model").isNotNull(),
                "input_per_1k": F.coalesce(
                    "input_per_1k", _price_literal(fallback.input_per_1k)
                ),
                "output_per_1k": F.coalesce(
                    "output_per_1k", _price_literal(fallback.output_per_1k)
                ),
            }
        )
        .drop("_listed_model")
    )


def token_cost() -> Column:
    """Compute a row's token cost using decimal arithmetic, rounding once to 8 decimal places."""
    cost_x1000 = F.col("input_tokens") * F.col("input_per_1k") + F.col(
        "output_tokens"
    ) * F.col("output_per_1k")
    return F.round(cost_x1000 * F.lit(Decimal("0.001")), 8).cast("double")


def price_calls(
    df: DataFrame,
    rates: Rates,
    fallback: Prices = FALLBACK_PRICES,
    model: str = "model",
    cost: str = "cost_usd",
) -> DataFrame:
    """Add each row's token cost as the ``cost`` column, looking up prices by the ``model`` column."""
    priced_df = attach_rates(df, rates, fallback, model).withColumn(cost, token_cost())
    return priced_df.drop("listed", "input_per_1k", "output_per_1k")


def infer_provider(model: ColumnOrName) -> Column:
    """Infer the provider from the model name's prefix (case-sensitive)."""
    matches = [
        F.when(as_column(model).startswith(prefix), provider)
        for provider, prefixes in PROVIDER_PREFIXES.items()
        for prefix in prefixes
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN))


def classify_provider(df: DataFrame) -> DataFrame:
    return df.withColumn("provider", infer_provider("model"))
