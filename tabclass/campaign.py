"""Schema of the bank telemarketing campaign dataset used by the built-in queries."""

from tabclass.schema import Field, Roles

# Feature columns of a call record, in table order.
FEATURE_FIELDS = (
    Field("age", "bigint"),
    Field("job", "string"),
    Field("marital", "string"),
    Field("education", "string"),
    Field("credit_default", "string", "default"),
    Field("housing", "string"),
    Field("loan", "string"),
    Field("contact", "string"),
    Field("month", "string"),
    Field("day_of_week", "string"),
    Field("duration", "bigint"),
    Field("campaign", "bigint"),
    Field("pdays", "bigint"),
    Field("previous", "bigint"),
    Field("poutcome", "string"),
    Field("emp_var_rate", "double", "emp.var.rate"),
    Field("cons_price_idx", "double", "cons.price.idx"),
    Field("cons_conf_idx", "double", "cons.conf.idx"),
    Field("euribor3m", "double"),
    Field("nr_employed", "bigint", "nr.employed"),
)
FIELDS = (*FEATURE_FIELDS, Field("y", "string"))

FEATURES = tuple(field.name for field in FEATURE_FIELDS)
COLUMNS = tuple(field.name for field in FIELDS)
CATEGORICAL = tuple(field.name for field in FEATURE_FIELDS if not field.is_number)

ROLES = Roles.assign(COLUMNS, label="y", categorical=CATEGORICAL)

# Feature groups: previous campaign history, and economic indicators on the day of the call.
HISTORY_FEATURES = ("pdays", "previous", "poutcome")
ECONOMY_FEATURES = (
    "emp_var_rate",
    "cons_price_idx",
    "cons_conf_idx",
    "euribor3m",
    "nr_employed",
)

_CALL_FIELDS_DDL = ", ".join(f"{field.name} {field.data_type}" for field in FIELDS)

# These tables are also streaming sources, which need an explicit schema before any files arrive.
STREAM_SCHEMAS = {
    "contacts": f"row_id bigint, branch_id bigint, called_at timestamp_ntz, {_CALL_FIELDS_DDL}",
    "prospects": (
        "request_id bigint, prospect_id bigint, branch_id bigint, "
        f"sent_at timestamp_ntz, arrived_at timestamp_ntz, {_CALL_FIELDS_DDL}"
    ),
    "outcomes": (
        "outcome_id bigint, prospect_id bigint, y string, decided_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "label_pairs": (
        "pair_id bigint, scorer string, branch_id bigint, "
        "scored_at timestamp_ntz, actual string, guess string"
    ),
}
