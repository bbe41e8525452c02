"""Predict order line sales with a random forest.

The default features include the risk tier, which is derived from sales and so leaks the target.
``predict_latest_months`` is a stricter evaluation: it omits the tier and uses a time-based split.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.errors import SchemaError, require_columns
from ordertide.frames import null_safe_join
from ordertide.functions.dates import month_number, period_label
from ordertide.functions.numbers import (
    as_double,
    exact_sum,
    zero_if_null,
    ratio,
    round_half_even,
)
from ordertide.models.forest import BAGS, Forest, ForestParams, aggregate_to_cells
from ordertide.models.splits import (
    TEST,
    TRAIN,
    in_latest_months,
    split_at_random,
    split_where,
)
from ordertide.operators.skew import broadcast_if_small
from ordertide.sources.scratch import checkpoint_frame

CALENDAR_FEATURES = ("order_month", "order_quarter", "order_week", "order_year")
TIER = "stockout_risk_tier"
TIER_CODE = "stockout_risk_tier_enc"
FEATURES = (*CALENDAR_FEATURES, TIER_CODE)

# Placeholder category for a null risk tier.
NO_TIER = "None"

# Up to this many cells, broadcast a prediction lookup table instead of scoring every row.
MAX_LOOKUP_CELLS = 1_000_000


@dataclass(frozen=True)
class SalesModel:
    """A fitted forest with its train and test ``rows`` and their aggregated ``cells``."""

    rows: DataFrame
    cells: DataFrame
    forest: Forest

    @classmethod
    def train(
        cls,
        fact_df: DataFrame,
        features: Sequence[str] = FEATURES,
        params: ForestParams = ForestParams(),
    ) -> "SalesModel":
        """Fit a forest using an 80/20 train/test split and the available features."""
        split_df, cells_df, used_features = split_and_aggregate(fact_df, features)
        return cls(
            split_df,
            cells_df,
            Forest.fit(cells_df.filter(f"split = '{TRAIN}'"), used_features, params),
        )

    @cached_property
    def cell_count(self) -> int:
        """The number of cells, an upper bound on the number of distinct feature combinations."""
        return self.cells.count()

    @property
    def tiers(self) -> list[str]:
        """The risk tiers in encoding order; empty if the tier is not a feature."""
        uses_tier = TIER_CODE in self.forest.features
        return self.rows.schema[TIER_CODE].metadata["tiers"] if uses_tier else []

    def predictions(self) -> DataFrame:
        """Return every row's label and split, with a prediction for test rows only."""
        id_cols = [name for name in self.rows.columns if name == "line_id"]
        prediction = F.expr(f"if(split = '{TEST}', prediction, NULL) AS prediction")
        return self.scored(self.rows).select(
            *id_cols, as_double("label"), "split", prediction
        )

    def metrics(self) -> DataFrame:
        """Return one row with the row counts and the test set's MAE, RMSE and R-squared."""
        scored_df = self.scored(self.rows.filter(f"split = '{TEST}'"))
        r2 = "if(min(actual) < max(actual), 1 - avg(miss * miss) / var_pop(actual), NULL)"
        metrics_df = scored_df.selectExpr(
            "double(label) AS actual", "actual - prediction AS miss"
        ).agg(
            F.count("*").alias("test_rows"),
            round_half_even(F.expr("avg(abs(miss))"), 2).alias("mae"),
            round_half_even(F.expr("sqrt(avg(miss * miss))"), 2).alias("rmse"),
            round_half_even(F.expr(r2), 3).alias("r2"),
        )
        row_count = self.cells.agg(zero_if_null(F.sum("lines"))).scalar()
        return metrics_df.select(row_count.alias("model_rows"), "*")

    def importances(self) -> Column:
        """Return a map column of feature name to importance."""
        pairs = self.forest.importances().items()
        return F.create_map(*[F.lit(item) for pair in pairs for item in pair])

    def scored(
        self, df: DataFrame, max_lookup_cells: int = MAX_LOOKUP_CELLS
    ) -> DataFrame:
        """Add a ``prediction`` column, which may be null for rows outside this model's test set.

        Rows with identical features share a prediction, so each feature combination is scored
        only once when the resulting lookup table is small enough to broadcast.
        """
        if self.cell_count > max_lookup_cells:
            return self.forest.predict(df)
        test_features_df = (
            self.cells.filter(f"split = '{TEST}'")
            .select(self.forest.features)
            .distinct()
        )
        return df.join(
            F.broadcast(self.forest.predict(test_features_df)),
            self.forest.features,
            "left",
        )


def can_train(fact_df: DataFrame) -> bool:
    """Return whether the fact table has the source column for at least one default feature."""
    return not {*CALENDAR_FEATURES, TIER}.isdisjoint(fact_df.columns)


def encode_risk_tier(fact_df: DataFrame, tiers: list[str] | None = None) -> DataFrame:
    """Label-encode the observed risk tiers (at most four) alphabetically, starting at 0.

    The column metadata stores the ``tiers``. Pass them back in to encode other data consistently.
    """
    tier = F.coalesce(TIER, F.lit(NO_TIER))
    tiers = (
        tiers
        or sorted(row[0] for row in fact_df.select(tier).distinct().collect())
        or [NO_TIER]
    )
    tier_code = F.array_position(F.lit(tiers), tier) - 1
    return fact_df.drop(TIER_CODE).select(
        "*", tier_code.alias(TIER_CODE, metadata={"tiers": tiers})
    )


def model_rows(fact_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Select the line id, available features and sales as ``label``, dropping incomplete rows."""
    inputs_df = _select_model_inputs(fact_df, features)
    encoded_df = encode_risk_tier(inputs_df) if TIER in inputs_df.columns else inputs_df
    output_cols = [
        name for name in ("line_id", *features, "label") if name in encoded_df.columns
    ]
    return encoded_df.filter("is_complete").select(output_cols)


def split_and_aggregate(
    fact_df: DataFrame, features: Sequence[str] = FEATURES, bags: int = BAGS
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return randomly split ``model_rows``, their cells and the features used, in a single scan.

    Aggregation groups by the unencoded tier and includes incomplete rows, so the distinct tiers
    can be read from the cells.
    """
    inputs_df = _select_model_inputs(fact_df, features)
    split_df = split_at_random(inputs_df).withColumn(
        "split", F.expr("if(is_complete, split, NULL)")
    )
    cells_df = aggregate_to_cells(
        split_df,
        [name for name in (*features, TIER) if name in inputs_df.columns],
        bags,
    )
    if TIER in inputs_df.columns:
        cells_df = encode_risk_tier(cells_df).drop(TIER)
        split_df = encode_risk_tier(
            split_df, cells_df.schema[TIER_CODE].metadata["tiers"]
        ).drop(TIER)
    used_features = [name for name in features if name in split_df.columns]
    return (
        split_df.filter("is_complete").drop("is_complete"),
        cells_df.dropna(subset="split"),
        used_features,
    )


def predict_latest_months(
    fact_df: DataFrame, test_months: int = 6, params: ForestParams = ForestParams()
) -> DataFrame:
    """Train on earlier months and predict the latest months' sales from date, category and quantity.

    Categories are target encoded by their mean training sales, falling back to the global mean
    if unseen. The forest is fitted to the residuals from that mean, so categories remain
    distinguishable even when they outnumber the leaves.
    """
    valid_df = fact_df.filter("order_date IS NOT NULL AND sales IS NOT NULL")
    is_test = in_latest_months(valid_df, test_months)
    # MLlib trees do not accept nulls, so impute a sentinel that sorts below every real quantity.
    units = F.coalesce(as_double("quantity"), F.lit(-1e19))
    split_df = split_where(
        valid_df.withColumns({"units": units, "label": F.col("sales")}), is_test
    )
    cells_df = aggregate_to_cells(
        split_df.filter(~is_test), [*CALENDAR_FEATURES, "product_type", "units"]
    )
    totals_df = cells_df.withColumn("sales", F.col("label") * F.col("lines"))
    mean_sales = ratio(exact_sum(totals_df, "sales"), F.sum("lines"))
    global_mean, min_label, max_label = map(
        F.lit, totals_df.agg(mean_sales, F.min("label"), F.max("label")).first()
    )
    category_means_df = broadcast_if_small(
        checkpoint_frame(
            totals_df.groupBy("product_type").agg(mean_sales.alias("usual"))
        )
    )

    def encode_category(df: DataFrame) -> DataFrame:
        joined_df = null_safe_join(df, category_means_df, ["product_type"], "left")
        return joined_df.withColumn("usual", F.coalesce("usual", global_mean))

    residuals_df = encode_category(cells_df).withColumn(
        "label", F.col("label") - F.col("usual")
    )
    forest = Forest.fit(residuals_df, [*CALENDAR_FEATURES, "usual", "units"], params)
    prediction = F.least(
        F.greatest(F.col("usual") + F.col("prediction"), min_label), max_label
    )
    return forest.predict(encode_category(split_df.filter(is_test))).select(
        "line_id",
        period_label(month_number()).alias("period"),
        as_double("label"),
        prediction.alias("prediction"),
    )


def _select_model_inputs(fact_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the line id, stored features, tier and ``label``, and add an ``is_complete`` flag."""
    require_columns(fact_df, "sales")
    has_tier = TIER_CODE in features and TIER in fact_df.columns
    available_cols = fact_df.drop(TIER_CODE).columns if has_tier else fact_df.columns
    stored_features = [name for name in features if name in available_cols]
    if not stored_features and not has_tier:
        raise SchemaError(
            f"the fact table has none of the features {', '.join(features)}"
        )
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in ("sales", *stored_features)
    )
    output_cols = [
        *{"line_id"}.intersection(fact_df.columns),
        *stored_features,
        *([TIER] if has_tier else []),
    ]
    return fact_df.selectExpr(
        *output_cols, "sales AS label", f"{is_complete} AS is_complete"
    )
