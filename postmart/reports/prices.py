"""Product price reports based on offers parsed from channel messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.relational.grouping import exact_median
from postmart.relational.sizes import repartition_if_small

# Matches offers such as "Examplol 500 mg tablets, price 1,250.50" or "**Examplol** PRICE:90".
# The capture groups are product, strength, form and price.
_WORD = r"\p{L}[\p{L}\p{M}\p{Nd}]*+"
_SEPARATOR = r"[ \t*,:]++"
_NUMBER = r"[0-9]++(?:,[0-9]{3}(?![0-9]))*+(?:\.[0-9]++)?+"
OFFER_PATTERN = (
    rf"(?<![\p{{L}}\p{{M}}\p{{Nd}}])({_WORD})"
    rf"(?:{_SEPARATOR}({_NUMBER} ?(?:mg|ml|g))(?:{_SEPARATOR}({_WORD}))?)?{_SEPARATOR}price{_SEPARATOR}({_NUMBER})%?"
)

_PRODUCT_VARIANT_COLUMNS = ("product", "strength", "form")


def extract_offers(messages: DataFrame) -> DataFrame:
    """Extract one row per offer from the lowercased text, numbered from 1 within each message.

    Strength and form are null if absent. A number followed by a percent sign is not a price.
    """

    def extract_group(index: int) -> Column:
        return F.nullif(F.regexp_extract("offer", OFFER_PATTERN, index), F.lit(""))

    text = F.lower("message_text")
    matches = F.filter(
        F.regexp_extract_all(text, F.lit(OFFER_PATTERN), 0), lambda x: ~x.endswith("%")
    )
    candidates = repartition_if_small(messages, "row_id").filter(text.contains("price"))
    return candidates.select("*", F.posexplode(matches).alias("place", "offer")).select(
        "row_id",
        (F.col("place") + 1).alias("offer_position"),
        "channel_name",
        "message_id",
        "message_date",
        extract_group(1).alias("product"),
        F.replace(extract_group(2), F.lit(" ")).alias("strength"),
        extract_group(3).alias("form"),
        F.replace(extract_group(4), F.lit(",")).cast("double").alias("price"),
    )


def compute_price_ranges(
    offer_fact: DataFrame, group_cols: tuple[str, ...] = _PRODUCT_VARIANT_COLUMNS[:1]
) -> DataFrame:
    """Return each product's offer, channel and variant counts, price range and cheapest channel.

    Add strength and form to ``group_cols`` to compare per variant. The median is exact to the cent.
    """
    items = offer_fact.withColumn("item", F.struct(*group_cols))
    price_stats = items.groupBy("item").agg(
        F.count("*").alias("offer_count"),
        F.count_distinct("channel_name").alias("channel_count"),
        F.count_distinct(F.struct(*_PRODUCT_VARIANT_COLUMNS)).alias("variant_count"),
        F.min(F.struct("price", "channel_name")).alias("cheapest"),
        F.max("price").alias("max_price"),
    )
    # Clamp cents to the int32 maximum. Clamped prices still rank highest, as the median requires.
    cents = F.least(F.round(F.col("price") * 100), F.lit(2**31 - 1)).cast("int")
    medians = exact_median(items.withColumn("cents", cents), ["item"], "cents")
    return price_stats.join(medians, "item").select(
        "item.*",
        "offer_count",
        "channel_count",
        "variant_count",
        F.col("cheapest.price").alias("min_price"),
        (F.col("median") / 100).alias("median_price"),
        "max_price",
        F.col("cheapest.channel_name").alias("cheapest_channel"),
    )
