"""The baseline model: logistic regression on standardised inputs, stored as a table with one row per term."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.functions.decisions import sigmoid
from callyield.functions.values import is_present, number_sql
from callyield.operators.encoding import CategoryEncoder, Standardizer, summarise_inputs
from callyield.operators.frames import (
    collect_at_most,
    present_numbers_sql,
    require_columns,
    create_local_df,
    split_columns_by_type,
)
from callyield.sources.tables import SCHEMAS

MAX_TERMS = 1_000
MAX_ITERATIONS = 1_000
TOLERANCE = 1e-10


class Term(NamedTuple):
    """Adds weight * (x - center) / spread to the log-odds, where x is a numeric value or an index into ``categories``.

    The term without a feature is the intercept.
    """

    term_id: int
    feature: str | None
    categories: list[str] | None
    center: float | None
    spread: float | None
    weight: float


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression terms and their ordered features. Terms with an unknown feature or missing value are ignored.

    Categories of high-cardinality features are stored in the ``codes`` lookup table, as in ``CategoryEncoder``.
    """

    terms: Sequence[Term]
    features: Sequence[str]
    codes: DataFrame | None = None

    @classmethod
    def from_table(
        cls, table: DataFrame, features: Sequence[str], codes: DataFrame | None = None
    ) -> Self:
        """Load a stored model."""
        rows = collect_at_most(table.select(*Term._fields), MAX_TERMS, "terms")
        return cls(
            sorted((Term(*row) for row in rows), key=lambda term: term.term_id),
            features,
            codes,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model's terms, including their encoding and scaling, to a DataFrame."""
        return create_local_df(spark, self.terms, SCHEMAS["model_terms"])

    def score(self, df: DataFrame, output_column: str = "probability") -> DataFrame:
        """Add a column with each row's predicted probability, which is never null."""
        terms = {
            f"_term{index}": term
            for index, term in enumerate(self.terms)
            if self._counts(term)
        }
        used_features = [term.feature for term in terms.values()]
        require_columns(df, used_features)
        text_cols, numeric_cols = split_columns_by_type(df, used_features)
        numeric_exprs = present_numbers_sql(df, numeric_cols)
        non_inline = {
            term.feature
            for term in terms.values()
            if term.feature in text_cols and term.categories is None
        }
        lookup_cols = sorted(non_inline) if self.codes is not None else []
        inline = {
            key: term.categories or []
            for key, term in terms.items()
            if term.feature in set(text_cols) - set(lookup_cols)
        }
        input_exprs = numeric_exprs | {
            feature: f"{feature}_code" for feature in lookup_cols
        }

        def build_term_sql(key: str, term: Term) -> str:
            x = f"{key}_code" if key in inline else input_exprs[term.feature]
            weight, center, scale = map(
                number_sql, (term.weight, term.center, term.spread)
            )
            return f"coalesce({weight} * ({x} - {center}) / {scale}, 0D)"

        intercept = sum(
            term.weight
            for term in self.terms
            if term.feature is None and is_present(term.weight)
        )
        margin = F.expr(
            " + ".join(
                [number_sql(intercept), *map(build_term_sql, terms, terms.values())]
            )
        )
        input_df = df.withColumns({key: F.col(terms[key].feature) for key in inline})
        encoded_df = CategoryEncoder.of_lists(df.sparkSession, inline).encode(input_df)
        if lookup_cols:
            encoded_df = CategoryEncoder(self.codes, lookup_cols, {}).encode(encoded_df)
        return encoded_df.select(*df.columns, sigmoid(margin).alias(output_column))

    def _counts(self, term: Term) -> bool:
        params = (term.center, term.spread, term.weight)
        return (
            term.feature in self.features
            and all(map(is_present, params))
            and term.spread != 0
        )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    balanced: bool = True,
    inverse_penalty: float = 1.0,
    summary: DataFrame | None = None,
) -> LogisticModel:
    """Fit on rows with a 0/1 ``label``, using MLlib's distributed L-BFGS.

    The objective is ``inverse_penalty`` * total log loss + half the sum of squared coefficients. MLlib averages the
    loss instead, so its penalty is divided by the total weight. With fewer than two classes, the model is empty and
    always predicts 0.5. A precomputed ``summary`` of the features and the label can be reused across fits.
    """
    summary = summarise_inputs(df, [*features, "label"]) if summary is None else summary
    label_stats = summary.where("feature = 'label'").first()
    if label_stats is None or label_stats.low == label_stats.high:
        return LogisticModel([], features)
    standardizer = Standardizer.from_summary(
        summary, *split_columns_by_type(df, features)
    )
    encoder = standardizer.codebook
    categories = {
        name: sorted(codes, key=codes.get) for name, codes in encoder.inline.items()
    }

    weight = (
        0.5
        / F.when(F.col("label") == 1, label_stats.mean).otherwise(1 - label_stats.mean)
        if balanced
        else F.lit(1.0)
    )
    train_df = standardizer.standardize(df).select(
        "label", weight.alias("weight"), array_to_vector("features").alias("features")
    )
    model = LogisticRegression(
        weightCol="weight",
        family="binomial",
        regParam=1 / (inverse_penalty * label_stats["count"]),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(train_df)

    terms = [
        Term(term_id, name, categories.get(name), *scale, float(coefficient))
        for term_id, ((name, scale), coefficient) in enumerate(
            zip(standardizer.scales.items(), model.coefficients), 1
        )
    ]
    intercept = Term(len(terms) + 1, None, None, None, None, model.intercept)
    all_inline = len(categories) == len(encoder.columns)
    return LogisticModel(
        [*terms, intercept], features, None if all_inline else encoder.table
    )
