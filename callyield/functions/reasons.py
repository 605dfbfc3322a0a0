"""Rule-based explanations of customer scores for relationship managers.

Signals are SQL predicates on the features. Their message templates are defined in separate mappings because the
scoring service and the dashboard describe the same signals differently.
"""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from callyield.functions.decisions import THRESHOLD, is_predicted_positive
from callyield.functions.values import as_column

# SQL predicate for each signal. Missing values never match.
SIGNALS = {
    "long_call": "duration > 300",
    "previous_success": "poutcome = 'success'",
    "cellular": "contact = 'cellular'",
    "no_loans": "housing = 'no' AND loan = 'no'",
    "favoured_job": "job IN ('retired', 'management', 'admin.')",
    "low_emp_var": "emp_var_rate < -1.5 AND emp_var_rate > double('-inf')",
    "warm_lead": "pdays < 30",
    "short_call": "duration < 100",
    "fatigue": "campaign > 10",
}

# Scoring service templates, strongest factor first, followed by fallbacks for when no signal is active.
FACTOR_TEXTS = {
    "long_call": "Long call duration ({duration}s) — strong engagement signal",
    "previous_success": "Previous campaign was successful",
    "cellular": "Contacted via cellular — higher response rate",
    "no_loans": "No existing loans — financially flexible",
    "favoured_job": "Job category '{job}' shows above-average subscription rate",
    "low_emp_var": "Favourable macroeconomic environment (low emp.var.rate)",
    "warm_lead": "Recently contacted {pdays} days ago — warm lead",
}
LIKELY_FALLBACK = ["Moderate probability based on combined customer profile"]
UNLIKELY_FALLBACK = [
    "Short call duration limits engagement signal",
    "No prior successful contact on record",
]
MAX_FACTORS = 3

# Dashboard severity and message template for each signal, in display order.
SIGNAL_MESSAGES = {
    "long_call": ("success", "✓ Long call duration ({duration}s)"),
    "previous_success": ("success", "✓ Previous campaign successful"),
    "no_loans": ("success", "✓ No existing loans"),
    "cellular": ("info", "✓ Cellular contact (higher response)"),
    "short_call": ("warning", "⚠ Short call — low engagement"),
    "fatigue": ("error", "✗ High contact count — fatigue risk"),
}

# Templates for the rule-based explanation, its two recommendations and the external LLM prompt.
EXPLANATION = (
    "Customer likely to {verdict} based on {factors}. Model confidence: {percent}%."
)
LIKELY_ADVICE = "RM should discuss term deposit options and highlight current rates."
UNLIKELY_ADVICE = (
    "Low likelihood — focus call on understanding objections before pitching."
)
PROMPT_TEMPLATE = (
    "You are a senior relationship manager at a bank. A customer (age {age}, job: {job}, marital: {marital}) has "
    "been assessed by our AI model with a {percent}% likelihood to subscribe to a term deposit. Key factors: "
    "{factors}. Write a brief 2-sentence explanation for a junior RM and a one-line action recommendation. Format: "
    "EXPLANATION: <text> | RECOMMENDATION: <text>"
)


def signal(name: str) -> Column:
    """Return whether the named signal is active for the row. The result is never null."""
    return F.expr(f"({SIGNALS[name]}) IS TRUE")


def render_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the given expression, falling back to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(as_column(values.get(name, name)).cast("string"))
    return F.concat(*parts)


def top_factors(
    probability: Column | str = "probability", threshold: float = THRESHOLD
) -> Column:
    """Return up to three factors that explain the row's score, or fallback text if none apply."""
    factors = _filter_by_signal(
        {name: render_template(text) for name, text in FACTOR_TEXTS.items()}
    )
    has_active_signal = F.greatest(*map(signal, FACTOR_TEXTS))
    return (
        F.when(has_active_signal, F.slice(factors, 1, MAX_FACTORS))
        .when(as_column(probability) > threshold, F.lit(LIKELY_FALLBACK))
        .otherwise(F.lit(UNLIKELY_FALLBACK))
        .alias("top_factors")
    )


def active_signals() -> Column:
    """Return the row's active dashboard signals as an array of (signal, severity, message) structs."""
    return _filter_by_signal(
        {
            name: F.struct(
                F.lit(name).alias("signal"),
                F.lit(severity).alias("severity"),
                render_template(text).alias("message"),
            )
            for name, (severity, text) in SIGNAL_MESSAGES.items()
        }
    )


def explanation_columns(
    probability: Column | str = "probability",
    factors: Column | str = "top_factors",
    threshold: float = THRESHOLD,
) -> list[Column]:
    """Build the ``explanation`` and ``recommendation`` columns from the probability and the top two factors."""
    is_positive = is_predicted_positive(probability, threshold)
    explanation = render_template(
        EXPLANATION,
        verdict=F.when(is_positive, "subscribe").otherwise("NOT subscribe"),
        factors=F.array_join(F.slice(factors, 1, 2), ", "),
        percent=_format_percent(probability),
    )
    recommendation = F.when(is_positive, LIKELY_ADVICE).otherwise(UNLIKELY_ADVICE)
    return [explanation.alias("explanation"), recommendation.alias("recommendation")]


def build_prompt(
    probability: Column | str = "probability", factors: Column | str = "top_factors"
) -> Column:
    """Build the prompt that asks an external LLM to explain the row's score."""
    return render_template(
        PROMPT_TEMPLATE,
        percent=_format_percent(probability),
        factors=F.array_join(factors, "; "),
    ).alias("prompt")


def _filter_by_signal(items: dict[str, Column]) -> Column:
    """Return the items whose signal is active, in order. Uses ``concat`` because ``filter`` lacks codegen support."""
    return F.concat(
        *(
            F.when(signal(name), F.array(item)).otherwise(F.array())
            for name, item in items.items()
        )
    )


def _format_percent(probability: Column | str) -> Column:
    return (as_column(probability) * 100).cast("decimal(4, 1)")
