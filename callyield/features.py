"""Definitions of the 20 campaign features: types, export names and expected values."""

# Model inputs and their Spark types, in the column order used by files, requests and models.
FEATURE_TYPES = {
    "age": "int",
    "job": "string",
    "marital": "string",
    "education": "string",
    "credit_default": "string",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "month": "string",
    "day_of_week": "string",
    "duration": "int",
    "campaign": "int",
    "pdays": "int",
    "previous": "int",
    "poutcome": "string",
    "emp_var_rate": "double",
    "cons_price_idx": "double",
    "cons_conf_idx": "double",
    "euribor3m": "double",
    "nr_employed": "double",
}
FEATURES = tuple(FEATURE_TYPES)
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if FEATURE_TYPES[name] == "string"
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if FEATURE_TYPES[name] != "string")
ECONOMIC_FEATURES = (
    "emp_var_rate",
    "cons_price_idx",
    "cons_conf_idx",
    "euribor3m",
    "nr_employed",
)

# Features known only after the call ends. Using them to choose whom to call would be data leakage.
POST_CALL_FEATURES = ("duration",)

# Table column names mapped to the names used in files and request bodies, where they differ.
EXPORT_NAMES = {
    "credit_default": "default",
    "emp_var_rate": "emp.var.rate",
    "cons_price_idx": "cons.price.idx",
    "cons_conf_idx": "cons.conf.idx",
    "nr_employed": "nr.employed",
}

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri")

# Age buckets: the lower edge is inclusive and the upper edge is exclusive.
AGE_EDGES = (0, 25, 35, 45, 55, 65, 100)
AGE_GROUPS = ("<25", "25-34", "35-44", "45-54", "55-64", "65+")

# Valid dashboard inputs: inclusive ranges and fixed option lists.
INPUT_RANGES = {
    "age": (18, 95),
    "duration": (0, 1500),
    "campaign": (1, 30),
    "pdays": (0, 999),
    "previous": (0, 7),
    "emp_var_rate": (-3.4, 1.4),
    "cons_price_idx": (92.0, 95.0),
    "cons_conf_idx": (-50.0, -26.0),
    "euribor3m": (0.6, 5.0),
    "nr_employed": (4963.6, 5228.1),
}
FIXED_OPTIONS = {"month": MONTHS, "day_of_week": WEEKDAYS}


def export_name(feature: str) -> str:
    """Return the name used for a feature in files and request bodies."""
    return EXPORT_NAMES.get(feature, feature)
