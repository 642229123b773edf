"""Collateral per application: value totals, kinds and the top asset.

All summaries are single hash aggregations keyed by (entity, application), so
they combine map-side before the shuffle; none sorts the asset rows. "Top
asset" picks come from ``max_by`` over an ordering struct rather than a window
with ``row_number``, which would sort every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpool.functions.text import contains_any, lower_text
from loanpool.operators.universe import asset_rows

APP_KEY = ["entity", "sz_application_no"]

# Attributes reported for the highest-valued assets, each taken separately.
SUMMARY_ATTRIBUTES = ["property_type", "property_subtype", "property_occupation",
                      "sz_postal_code", "sz_cersai_sec_int_id", "dt_cersai"]

# Attributes copied from the single top asset row.
TOP_ASSET_COLUMNS = ["i_asset_srno", "property_type", "property_subtype", "property_occupation",
                     "sz_cersai_sec_int_id", "dt_cersai", "sz_postal_code"]


def asset_kind_flags(type_col: str = "property_type") -> dict[str, Column]:
    """Kind tests on the lower-cased property type, NULL as empty (substring tests)."""
    t = lower_text(type_col)
    return {
        "is_residential": t.contains("residential"),
        "is_plot": contains_any(t, ["plot", "land"]),
        "is_shed": contains_any(t, ["industrial", "shed"]),
        "is_commercial": t.contains("commercial"),
    }


def collateral_summary(assets: DataFrame) -> DataFrame:
    """Per application: totals, residential share, kind counts and top attributes.

    Each attribute is the first non-NULL value after ordering the assets by
    value (NULL as 0) descending, so attributes may come from different assets.
    """
    kinds = asset_kind_flags()
    v = F.coalesce(F.col("a_i_tot_valuation"), F.lit(0).cast("decimal(18,2)"))
    rows = asset_rows(assets).select(*APP_KEY, *SUMMARY_ATTRIBUTES, v.alias("_v"),
                                     *[c.alias(k) for k, c in kinds.items()])
    total = F.sum("_v")
    residential = F.sum(F.when(F.col("is_residential"), F.col("_v")).otherwise(F.lit(0)))
    # Among equally valued assets the greatest attribute value wins, so the
    # result does not depend on row order.
    attrs = [F.max_by(F.col(a), F.when(F.col(a).isNotNull(), F.struct(F.col("_v"), F.col(a)))).alias(a)
             for a in SUMMARY_ATTRIBUTES]
    agg = rows.groupBy(*APP_KEY).agg(
        total.cast("decimal(18,2)").alias("total_property_value"),
        residential.cast("decimal(18,2)").alias("residential_property_value"),
        F.count_if(F.col("is_plot")).alias("plot_count"),
        F.count_if(F.col("is_shed")).alias("industrial_shed_count"),
        F.count_if(F.col("is_commercial")).alias("commercial_property_cnt"),
        *attrs,
    )
    pct = F.when(F.col("total_property_value") == 0, F.lit(0.0)).otherwise(
        F.col("residential_property_value").cast("double") * F.lit(100.0)
        / F.col("total_property_value").cast("double"))
    return agg.select(*APP_KEY, "total_property_value", "residential_property_value",
                      pct.alias("residential_pct"), "plot_count", "industrial_shed_count",
                      "commercial_property_cnt", *SUMMARY_ATTRIBUTES)


# Last tie-breakers of the top-asset order, so that fully tied rows still
# resolve the same way on every run.
TIE_BREAK_COLUMNS = ["property_type", "property_subtype", "property_occupation", "sz_cersai_sec_int_id",
                     "dt_cersai", "sz_postal_code"]


def _value_order(nulls_first: bool = False, date_col: str | None = None, after_date: Column | None = None
                 ) -> Column:
    """Ordering struct for the top asset: value, then valuation date, then lowest serial.

    ``max_by`` keeps the row with the greatest struct. An unvalued asset ranks
    below every valued one unless ``nulls_first`` asks for the reverse;
    ``after_date`` is an extra key (greatest wins) placed before the serial.
    """
    val = F.col("a_i_tot_valuation")
    has_value = val.isNull() if nulls_first else val.isNotNull()
    parts = [has_value.alias("h"), F.coalesce(val, F.lit(0).cast("decimal(18,2)")).alias("v")]
    if date_col:
        parts.append(F.coalesce(F.col(date_col), F.lit("0001-01-01").cast("date")).alias("d"))
    if after_date is not None:
        parts.append(after_date.alias("p"))
    parts.append((-F.coalesce(F.col("i_asset_srno"), F.lit(2**31 - 1))).cast("long").alias("s"))
    parts += [F.col(c) for c in TIE_BREAK_COLUMNS]
    return F.struct(*parts)


def top_asset(assets: DataFrame, columns: list[str] | None = None, date_col: str | None = None,
              nulls_first: bool = False) -> DataFrame:
    """One whole asset row per application: the highest-valued, plus the asset count."""
    columns = columns or TOP_ASSET_COLUMNS
    picked = F.max_by(F.struct(F.col("a_i_tot_valuation").alias("top_value"), *[F.col(c) for c in columns]),
                      _value_order(nulls_first, date_col))
    agg = asset_rows(assets).groupBy(*APP_KEY).agg(picked.alias("_top"), F.count(F.lit(1)).alias("asset_count"))
    return agg.select(*APP_KEY, "_top.top_value", *[F.col(f"_top.{c}").alias(c) for c in columns], "asset_count")


def top_asset_with_totals(assets: DataFrame, variant: str = "he", columns: list[str] | None = None) -> DataFrame:
    """Top asset plus application totals, in the flag-report forms.

    ``he``: value, then latest valuation date, unvalued first; adds commercial,
    plot and shed counts and the residential percent. ``msme``: also orders by
    ``is_pni`` ascending; adds industrial-only, plot-only and vacant-land counts.
    """
    columns = columns or ["i_asset_srno", "property_type", "property_subtype", "sz_subtype",
                          "property_occupation", "sz_cersai_sec_int_id", "dt_cersai", "city", "state",
                          "sz_postal_code", "is_under_construction", "is_pni", "sz_address_1"]
    t = lower_text("property_type")
    val = F.col("a_i_tot_valuation")
    # The small-business form prefers an asset not marked as the primary one (is_pni ascending).
    not_pni = -F.coalesce(F.col("is_pni").cast("string").rlike("^1$|^Y$").cast("int"), F.lit(0))
    order = _value_order(nulls_first=True, date_col="dt_valdate", after_date=not_pni if variant == "msme" else None)
    aggs = [
        F.max_by(F.struct(val.alias("top_value"), *[F.col(c) for c in columns]), order).alias("_top"),
        F.sum(val).cast("decimal(18,2)").alias("total_property_value"),
        F.count(F.lit(1)).alias("asset_count"),
        F.sum(F.when(t.contains("residential"), val).otherwise(F.lit(0).cast("decimal(18,2)")))
        .cast("decimal(18,2)").alias("residential_property_value"),
        F.count_if(t.contains("residential")).alias("residential_property_cnt"),
    ]
    if variant == "he":
        aggs += [
            F.count_if(t.contains("commercial")).alias("commercial_property_cnt"),
            F.count_if(contains_any(t, ["plot", "land"])).alias("plot_count"),
            F.count_if(contains_any(t, ["industrial", "shed"])).alias("industrial_shed_count"),
        ]
    else:
        occ = F.upper(F.col("property_occupation"))
        sub = F.upper(F.col("sz_subtype"))
        aggs += [
            F.count_if(t.contains("industrial")).alias("industrial_property_cnt"),
            F.count_if(t.contains("plot")).alias("asset_plot_count"),
            F.count_if(contains_any(occ, ["VCNT", "VACANT"]) | t.contains("plot")
                       | sub.isin("VACANT LAND", "PLOT")).alias("vacant_land_cnt"),
        ]
    agg = asset_rows(assets).groupBy(*APP_KEY).agg(*aggs)
    out = agg.select("*", "_top.*").drop("_top")
    if variant == "he":
        out = out.withColumn(
            "residential_pct",
            F.when(F.col("total_property_value") > 0,
                   F.coalesce(F.col("residential_property_value"), F.lit(0)).cast("double") * 100.0
                   / F.col("total_property_value").cast("double")).otherwise(F.lit(0.0)))
    return out
