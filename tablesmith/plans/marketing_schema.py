"""Column lists and types of the customer extract and of the warehouse tables built from it."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablesmith.operators.numbering import permutation_rounds

# The 28 input columns of the customer extract, in the extract's order, with their types.
RAW_FIELDS: list[tuple[str, DataType]] = [
    ("User_ID", LongType()),
    ("Year_Birth", LongType()),
    ("Education", StringType()),
    ("Marital_Status", StringType()),
    ("Income", DoubleType()),
    ("Kidhome", LongType()),
    ("Teenhome", LongType()),
    ("Date_Enroll", StringType()),
    ("Recency", LongType()),
    ("Country", StringType()),
    ("Complain", LongType()),
    ("NumWebPurchases", LongType()),
    ("NumCatalogPurchases", LongType()),
    ("NumStorePurchases", LongType()),
    ("NumWebVisitsMonth", LongType()),
    ("MntWines", LongType()),
    ("MntFruits", LongType()),
    ("MntMeats", LongType()),
    ("MntFishs", LongType()),
    ("MntSweets", LongType()),
    ("MntGolds", LongType()),
    ("AcceptedCmp1", LongType()),
    ("AcceptedCmp2", LongType()),
    ("AcceptedCmp3", LongType()),
    ("AcceptedCmp4", LongType()),
    ("AcceptedCmp5", LongType()),
    ("Response", LongType()),
    ("NumDealsPurchases", LongType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_FIELDS])

# Campaign acceptance flags, turned into booleans in the warehouse.
FLAG_COLUMNS = ["AcceptedCmp1", "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5", "Response"]

# The five generated permutation keys; each column's name is also the salt of its draw.
PERMUTATION_KEYS = ["Purchase_ID", "Consumption_ID", "Response_ID", "Deal_Storage_ID", "Survey_Approach_ID"]

# Complaint categories by the first letter of the complaint code; anything else is "Other".
COMPLAINT_LABELS = [
    ("N", "No Complain"),
    ("A", "Employee Attitude"),
    ("P", "Payment Problem"),
    ("S", "Shipping Issue"),
]
COMPLAINT_LETTERS = ["A", "P", "S"]

# Generated dates: responses in [2015-01-01, 2015-04-01), clicks in [2014-12-15, 2014-12-31].
RESPONSE_DATE_RANGE = ("2015-01-01", "2015-04-01", False)
CLICK_DATE_RANGE = ("2014-12-15", "2014-12-31", True)

# The 38 columns of the wide table, in written order.
WIDE_COLUMNS = [
    "User_ID", "Year_Birth", "Education", "Marital_Status", "Income",
    "Kidhome", "Teenhome", "Date_Enroll", "Recency", "Country",
    "Complain_Code", "Complain_Category", "Complain_Times", "Purchase_ID",
    "NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases", "NumWebVisitsMonth",
    "Consumption_ID", "MntWines", "MntFruits", "MntMeats", "MntFishs",
    "MntSweets", "MntGolds", "Response_ID", "Date_Response", "AcceptedCmp1",
    "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5", "Response",
    "Survey_Approach_ID", "Date_Click", "Channel_Type", "Deal_Storage_ID", "NumDealsPurchases",
]

WIDE_TABLE = "Marketing_Dataset_Full"

# The seven entity tables and their columns, in written order.
ENTITY_TABLES: dict[str, list[str]] = {
    "Customer": ["User_ID", "Year_Birth", "Education", "Marital_Status", "Income",
                 "Kidhome", "Teenhome", "Date_Enroll", "Recency", "Country"],
    "Complain": ["Complain_Code", "User_ID", "Complain_Category", "Complain_Times"],
    "Purchases": ["Purchase_ID", "User_ID", "NumWebPurchases", "NumCatalogPurchases",
                  "NumStorePurchases", "NumWebVisitsMonth"],
    "Product_Consumption": ["Consumption_ID", "User_ID", "Purchase_ID", "MntWines", "MntFruits",
                            "MntMeats", "MntFishs", "MntSweets", "MntGolds"],
    "Campaign_Response": ["Response_ID", "User_ID", "Date_Response", "AcceptedCmp1", "AcceptedCmp2",
                          "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5", "Response"],
    "Survey_Approach": ["Survey_Approach_ID", "Response_ID", "Date_Click", "Channel_Type"],
    "Deals": ["Deal_Storage_ID", "Purchase_ID", "User_ID", "NumDealsPurchases"],
}

# The key that tells an entity's rows apart; customer rows have none.
ENTITY_KEYS = {
    "Complain": "Complain_Code",
    "Purchases": "Purchase_ID",
    "Product_Consumption": "Consumption_ID",
    "Campaign_Response": "Response_ID",
    "Survey_Approach": "Survey_Approach_ID",
    "Deals": "Deal_Storage_ID",
}

# All eight written tables, in the order they are written.
TABLE_COLUMNS: dict[str, list[str]] = {WIDE_TABLE: WIDE_COLUMNS, **ENTITY_TABLES}


def _wide_type(name: str) -> DataType:
    if name == "Complain_Times":
        return LongType()
    if name in FLAG_COLUMNS:
        return BooleanType()
    if name in ("Date_Enroll", "Date_Response", "Date_Click"):
        return DateType()
    if name in PERMUTATION_KEYS:
        return LongType()
    if name in ("Complain_Code", "Complain_Category", "Channel_Type"):
        return StringType()
    return dict(RAW_FIELDS)[name]


WIDE_TYPES: dict[str, DataType] = {c: _wide_type(c) for c in WIDE_COLUMNS}


def table_schema(name: str) -> StructType:
    """Declared schema of one written table."""
    return StructType([StructField(c, WIDE_TYPES[c], True) for c in TABLE_COLUMNS[name]])


def keys_needed(columns: list[str]) -> list[str]:
    """Permutation keys a projection needs, in generation order."""
    return [k for k in PERMUTATION_KEYS if k in columns]


def _draw_sql(salt: str, seed: int = 42) -> str:
    return f"CAST(('0x' || substr(md5(concat_ws('|', '{seed}', '{salt}', CAST(_ordinal AS VARCHAR))), 1, 15)) AS BIGINT)"


def _permuted_sql(salt: str) -> str:
    """The ordinal's place in the permutation of 1..N that ``salt`` names, N being the rows of the extract."""
    rounds = ", ".join(f"[{turn}, {times}, {plus}]" for turn, times, plus in permutation_rounds(salt))
    turned = "((s[1] + r[1]) % _n)"
    mixed = f"(({turned} * r[2] + r[3]) & (_below - 1))"
    step = f"[CASE WHEN {turned} < _below THEN xor({mixed}, {mixed} >> _half) ELSE {turned} END]"
    return f"list_reduce([{rounds}], lambda s, r: {step}, [_ordinal - 1])[1] + 1"


_ENROLL_SQL = """coalesce(
      CAST(try_strptime(trim(Date_Enroll), '%Y-%m-%d') AS DATE),
      CASE WHEN regexp_matches(trim(Date_Enroll), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$') THEN
        CAST(try_strptime(split_part(trim(Date_Enroll), '/', 1) || '/' || split_part(trim(Date_Enroll), '/', 2)
                          || '/20' || split_part(trim(Date_Enroll), '/', 3), '%m/%d/%Y') AS DATE) END)"""


def _wide_sql() -> str:
    flags = ",\n    ".join(f"coalesce({f} <> 0, true) AS {f}" for f in FLAG_COLUMNS)
    perms = ",\n    ".join(f"{_permuted_sql(k)} AS {k}" for k in PERMUTATION_KEYS)
    code = (f"(CASE WHEN Complain = 0 THEN 'N' ELSE ['A', 'P', 'S'][CAST({_draw_sql('Complain_Code')} % 3 AS INTEGER) + 1] END)"
            " || printf('%04d', _ordinal)")
    return f"""
WITH n AS (SELECT count(*) AS _n, CAST(floor(log2(greatest(1, count(*)))) AS BIGINT) AS _bits FROM marketing_raw),
r AS (SELECT m.*, row_number() OVER () AS _ordinal, _n, CAST(1 AS BIGINT) << _bits AS _below, (_bits + 1) // 2 AS _half FROM marketing_raw m, n),
g AS (
  SELECT * EXCLUDE (Date_Enroll, Complain, AcceptedCmp1, AcceptedCmp2, AcceptedCmp3, AcceptedCmp4, AcceptedCmp5, Response),
    {_ENROLL_SQL} AS Date_Enroll,
    Complain AS Complain_Times,
    {code} AS Complain_Code,
    CAST(DATE '2015-01-01' + CAST({_draw_sql('Date_Response')} % 90 AS INTEGER) AS DATE) AS Date_Response,
    ['Landing Page', 'Website', 'Email', 'Facebook'][CAST({_draw_sql('Channel_Type')} % 4 AS INTEGER) + 1] AS Channel_Type,
    CAST(DATE '2014-12-15' + CAST({_draw_sql('Date_Click')} % 17 AS INTEGER) AS DATE) AS Date_Click,
    {flags},
    {perms}
  FROM r)
SELECT {", ".join(c if c != "Complain_Category" else
                  "CASE substr(Complain_Code, 1, 1) WHEN 'N' THEN 'No Complain' WHEN 'A' THEN 'Employee Attitude' "
                  "WHEN 'P' THEN 'Payment Problem' WHEN 'S' THEN 'Shipping Issue' ELSE 'Other' END AS Complain_Category"
                  for c in WIDE_COLUMNS)}
FROM g
"""


# Reference SQL of the wide table; the stored order is the order DuckDB scans the single extract file.
WIDE_TABLE_SQL = _wide_sql()


def table_sql(name: str) -> str:
    """Reference SQL of one written table as a projection of the wide table."""
    return f"SELECT {', '.join(TABLE_COLUMNS[name])} FROM ({WIDE_TABLE_SQL})"


def _manifest_sql() -> str:
    parts = []
    for name, cols in TABLE_COLUMNS.items():
        arr = "[" + ", ".join(f"'{c}'" for c in cols) + "]"
        parts.append(f"SELECT '{name}' AS table_name, {arr} AS column_names, (SELECT count(*) FROM marketing_raw) AS row_count")
    return "\nUNION ALL\n".join(parts)


MANIFEST_SQL = _manifest_sql()


def _reload_profile_sql() -> str:
    parts = []
    for name, cols in TABLE_COLUMNS.items():
        for i, c in enumerate(cols):
            parts.append(
                f"SELECT '{name}' AS table_name, {i + 1} AS position, '{c}' AS column_name, "
                f"'{WIDE_TYPES[c].simpleString()}' AS data_type, count({c}) AS non_null_count, count(*) AS row_count FROM w")
    return f"WITH w AS ({WIDE_TABLE_SQL})\n" + "\nUNION ALL\n".join(parts)


RELOAD_PROFILE_SQL = _reload_profile_sql()
