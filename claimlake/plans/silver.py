"""Silver layer: trimmed, deduplicated and flattened tables.

Deduplication is deterministic: each key keeps the row that sorts first by
the non-key columns in schema order (ascending, NULLs last, binary string
order), so the result does not depend on partitioning or rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cleansing import trim_spaces
from claimlake.operators.columns import filter_any_present, filter_non_empty, flatten_struct, trim_string_columns
from claimlake.operators.dedup import keep_first
from claimlake.operators.explode import split_tokens
from claimlake.plans import bronze
from claimlake.plans.bronze import CLAIM_CORE

# Separators of a compound provider name: a comma, or the lower-case word
# 'and' with any surrounding white space. The default matches 'and' inside
# words too (so 'Sandor' splits); the whole-word form needs no letter, digit
# or underscore next to it.
NAME_SEPARATORS = r"\s*and\s*|,"
NAME_SEPARATORS_WHOLE_WORD = r"\s*(?<![\p{L}\p{N}_])and(?![\p{L}\p{N}_])\s*|,"

LINE_ORDER = ["MemberID", "ProviderID", "ClaimDate", "Status", "Amount", "CPTCodes"]
LOCATION_FIELDS = ["Address", "City", "State"]


# ---------------------------------------------------------------- dimensions
def clean_members(members: DataFrame) -> DataFrame:
    """Trim every string column, then keep one row per MemberID (NULL ids form one group)."""
    return keep_first(trim_string_columns(members), ["MemberID"])


def clean_providers(providers: DataFrame) -> DataFrame:
    """Trim ProviderID, TIN and Name, then keep one row per ProviderID; inactive ones stay."""
    return keep_first(trim_string_columns(bronze.providers_as_loaded(providers)), ["ProviderID"])


def clean_diagnosis(diagnosis: DataFrame) -> DataFrame:
    """Trim codes and descriptions, then keep the smallest description per code."""
    return keep_first(trim_string_columns(diagnosis), ["Code"])


# ------------------------------------------------------- provider flattening
def provider_specialties(providers: DataFrame) -> DataFrame:
    """One row per specialty element that is neither NULL nor ''; not trimmed or deduplicated."""
    out = providers.select("ProviderID", "TIN", "Name", "IsActive", F.explode("Specialties").alias("Specialty"))
    return filter_non_empty(out, "Specialty")


def provider_locations(providers: DataFrame) -> DataFrame:
    """One row per location element with at least one field present."""
    loc = providers.select("ProviderID", "TIN", "Name", "IsActive", F.explode("Locations").alias("loc"))
    flat = flatten_struct(loc, "loc", LOCATION_FIELDS)
    return filter_any_present(flat, LOCATION_FIELDS)


def name_parts(name: Column, whole_word: bool = False) -> Column:
    """The trimmed, non-empty parts of a compound provider name, as an array."""
    pattern = NAME_SEPARATORS_WHOLE_WORD if whole_word else NAME_SEPARATORS
    parts = F.split(F.regexp_replace(name, pattern, ","), ",", -1)
    return F.filter(F.transform(parts, lambda p: trim_spaces(p)), lambda p: p != F.lit(""))


def provider_names(providers: DataFrame, whole_word: bool = False) -> DataFrame:
    """One row per part of a compound provider name; a NULL name gives no rows."""
    return providers.select(
        "ProviderID", "TIN", "IsActive", F.explode(name_parts(F.col("Name"), whole_word)).alias("Name")
    )


def provider_unified(providers: DataFrame) -> DataFrame:
    """Per provider, the product of its name parts, locations and specialties.

    Built with three generators on each provider row, so no join or shuffle
    is needed. NULL or empty location and specialty arrays count as one NULL.
    """
    named = providers.select(
        "ProviderID", "TIN", "IsActive", "Locations", "Specialties",
        F.explode(name_parts(F.col("Name"))).alias("Name"),
    )
    located = named.select(
        "ProviderID", "TIN", "IsActive", "Name", "Specialties", F.explode_outer("Locations").alias("loc")
    )
    return located.select(
        "ProviderID", "TIN", "IsActive", "Name",
        F.col("loc.Address").alias("Address"),
        F.col("loc.City").alias("City"),
        F.col("loc.State").alias("State"),
        F.explode_outer("Specialties").alias("Specialty"),
    )


# ---------------------------------------------------------------- claim lines
def claim_lines(
    claims: DataFrame,
    keep_uncoded: bool = False,
    trim_tokens: bool = False,
) -> DataFrame:
    """One row per (ClaimID, diagnosis token) with one procedure token each.

    Every string column is trimmed, the ';'-lists are split (empty tokens
    kept) and each (claim, diagnosis) keeps its smallest row by
    MemberID, ProviderID, ClaimDate, Status, Amount, CPTCodes.

    Within one input row all candidates differ only in the procedure token,
    so instead of materialising the diagnosis x procedure product the row
    carries the smallest procedure token (``array_min``) and only the
    diagnoses are exploded. A NULL list drops the row unless ``keep_uncoded``.
    """
    core = claims.select(*CLAIM_CORE)
    if not keep_uncoded:
        # Trimming keeps NULL as NULL, so the filter can run first and reach the scan.
        core = core.filter(F.col("ICD10Codes").isNotNull() & F.col("CPTCodes").isNotNull())
    core = trim_string_columns(core)
    icd = split_tokens("ICD10Codes", ";", trim_tokens)
    cpt = F.array_min(split_tokens("CPTCodes", ";", trim_tokens))
    gen = F.explode_outer if keep_uncoded else F.explode
    lines = core.select(
        "ClaimID", "MemberID", "ProviderID", "ClaimDate", "Status", "Amount",
        gen(icd).alias("ICD10Codes"),
        cpt.alias("CPTCodes"),
    )
    return keep_first(lines, ["ClaimID", "ICD10Codes"], LINE_ORDER)


def claim_lines_from_sources(batch: DataFrame, stream: DataFrame | None = None, **kw) -> DataFrame:
    """Claim lines of the batch claims, stacked by name with streamed claims when given."""
    src = batch.select(*CLAIM_CORE)
    if stream is not None:
        src = src.unionByName(stream.select(*CLAIM_CORE))
    return claim_lines(src, **kw)


# ------------------------------------------------ silver from raw tables
def silver_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_members(bronze.bronze_members(spark, data_dir))


def silver_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_providers(bronze.bronze_providers(spark, data_dir))


def silver_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_diagnosis(bronze.bronze_diagnosis(spark, data_dir))


def silver_claim_lines(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return claim_lines(bronze.bronze_claims(spark, data_dir), **kw)


def silver_claim_lines_with_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_lines_from_sources(
        bronze.bronze_claims(spark, data_dir), bronze.bronze_claims_stream(spark, data_dir)
    )




# ---------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each silver table holds;
# the claim-line statement materialises the full diagnosis x procedure
# product, so it also checks the array_min shortcut above.
CLEAN_MEMBERS_SQL = """
SELECT * FROM (
  SELECT trim(MemberID, ' ') AS MemberID, trim(Name, ' ') AS Name, trim(DateOfBirth, ' ') AS DateOfBirth,
         trim(Gender, ' ') AS Gender, trim(PlanType, ' ') AS PlanType, trim(State, ' ') AS State,
         CAST(EnrollDate AS DATE) AS EnrollDate, trim(Email, ' ') AS Email
  FROM member_roster)
QUALIFY row_number() OVER (PARTITION BY MemberID ORDER BY Name ASC NULLS LAST, DateOfBirth ASC NULLS LAST,
  Gender ASC NULLS LAST, PlanType ASC NULLS LAST, State ASC NULLS LAST, EnrollDate ASC NULLS LAST,
  Email ASC NULLS LAST) = 1
"""

CLEAN_PROVIDERS_SQL = """
SELECT * FROM (
  SELECT trim(ProviderID, ' ') AS ProviderID, trim(TIN, ' ') AS TIN, trim(Name, ' ') AS Name,
         IsActive, Specialties, Locations
  FROM provider_directory)
QUALIFY row_number() OVER (PARTITION BY ProviderID ORDER BY TIN ASC NULLS LAST, Name ASC NULLS LAST,
  IsActive ASC NULLS LAST, Specialties ASC NULLS LAST, Locations ASC NULLS LAST) = 1
"""

CLEAN_DIAGNOSIS_SQL = """
SELECT * FROM (SELECT trim(Code, ' ') AS Code, trim(Description, ' ') AS Description FROM diagnosis_catalog)
QUALIFY row_number() OVER (PARTITION BY Code ORDER BY Description ASC NULLS LAST) = 1
"""

PROVIDER_SPECIALTIES_SQL = f"""
WITH p AS ({CLEAN_PROVIDERS_SQL}),
s AS (SELECT ProviderID, TIN, Name, IsActive, unnest(Specialties) AS Specialty FROM p)
SELECT * FROM s WHERE Specialty IS NOT NULL AND Specialty <> ''
"""

PROVIDER_LOCATIONS_SQL = f"""
WITH p AS ({CLEAN_PROVIDERS_SQL}),
l AS (SELECT ProviderID, TIN, Name, IsActive, unnest(Locations) AS loc FROM p)
SELECT ProviderID, TIN, Name, IsActive, loc.Address AS Address, loc.City AS City, loc.State AS State
FROM l WHERE loc.Address IS NOT NULL OR loc.City IS NOT NULL OR loc.State IS NOT NULL
"""


def _names_sql(pattern: str) -> str:
    return f"""
WITH p AS ({CLEAN_PROVIDERS_SQL}),
n AS (SELECT ProviderID, TIN, IsActive,
             unnest(string_split(regexp_replace(Name, '{pattern}', ',', 'g'), ',')) AS part FROM p)
SELECT ProviderID, TIN, IsActive, trim(part, ' ') AS Name FROM n WHERE trim(part, ' ') <> ''
"""


PROVIDER_NAMES_SQL = _names_sql(r"\s*and\s*|,")
PROVIDER_NAMES_WHOLE_WORD_SQL = _names_sql(r"\s*\band\b\s*|,")

PROVIDER_UNIFIED_SQL = f"""
WITH p AS ({CLEAN_PROVIDERS_SQL}),
n AS (SELECT ProviderID, TIN, IsActive, Locations, Specialties,
             unnest(string_split(regexp_replace(Name, '\\s*and\\s*|,', ',', 'g'), ',')) AS part FROM p),
nn AS (SELECT * EXCLUDE (part), trim(part, ' ') AS Name FROM n WHERE trim(part, ' ') <> ''),
l AS (SELECT * EXCLUDE (Locations),
             unnest(CASE WHEN len(Locations) > 0 THEN Locations ELSE [NULL] END) AS loc FROM nn),
s AS (SELECT * EXCLUDE (Specialties),
             unnest(CASE WHEN len(Specialties) > 0 THEN Specialties ELSE [NULL] END) AS Specialty FROM l)
SELECT ProviderID, TIN, IsActive, Name, loc.Address AS Address, loc.City AS City, loc.State AS State, Specialty
FROM s
"""


def claim_lines_sql(claims_sql: str, keep_uncoded: bool = False, trim_tokens: bool = False) -> str:
    """DuckDB claim lines over a CTE of bronze claims (full product, then dedup)."""
    tok = "trim(tok, ' ')" if trim_tokens else "tok"
    icd_list = "string_split(ICD10Codes, ';')"
    cpt_list = "string_split(CPTCodes, ';')"
    if keep_uncoded:
        icd_list = f"coalesce({icd_list}, [NULL])"
        cpt_list = f"coalesce({cpt_list}, [NULL])"
    where = "" if keep_uncoded else "WHERE ICD10Codes IS NOT NULL AND CPTCodes IS NOT NULL"
    return f"""
WITH bc AS ({claims_sql}),
t AS (SELECT trim(ClaimID, ' ') AS ClaimID, trim(MemberID, ' ') AS MemberID, trim(ProviderID, ' ') AS ProviderID,
             ClaimDate, trim(Status, ' ') AS Status, Amount,
             trim(ICD10Codes, ' ') AS ICD10Codes, trim(CPTCodes, ' ') AS CPTCodes FROM bc),
x AS (SELECT * EXCLUDE (ICD10Codes, CPTCodes), {icd_list} AS icds, {cpt_list} AS cpts FROM t {where}),
y AS (SELECT * EXCLUDE (icds, cpts), unnest(icds) AS tok, cpts FROM x),
y2 AS (SELECT * EXCLUDE (tok), {tok} AS ICD10Codes FROM y),
z AS (SELECT * EXCLUDE (cpts), unnest(cpts) AS tok FROM y2),
z2 AS (SELECT * EXCLUDE (tok), {tok} AS CPTCodes FROM z)
SELECT ClaimID, MemberID, ProviderID, ClaimDate, Status, Amount, ICD10Codes, CPTCodes FROM z2
QUALIFY row_number() OVER (PARTITION BY ClaimID, ICD10Codes ORDER BY MemberID ASC NULLS LAST,
  ProviderID ASC NULLS LAST, ClaimDate ASC NULLS LAST, Status ASC NULLS LAST, Amount ASC NULLS LAST,
  CPTCodes ASC NULLS LAST) = 1
"""


CLAIM_LINES_SQL = claim_lines_sql(bronze.BRONZE_CLAIMS_SQL)
CLAIM_LINES_KEEP_UNCODED_SQL = claim_lines_sql(bronze.BRONZE_CLAIMS_SQL, keep_uncoded=True)
CLAIM_LINES_TRIMMED_TOKENS_SQL = claim_lines_sql(bronze.BRONZE_CLAIMS_SQL, trim_tokens=True)
CLAIM_LINES_WITH_STREAM_SQL = claim_lines_sql(
    f"SELECT ClaimID, MemberID, ProviderID, ClaimDate, Status, Amount, ICD10Codes, CPTCodes "
    f"FROM ({bronze.BRONZE_CLAIMS_SQL}) UNION ALL SELECT * FROM ({bronze.BRONZE_STREAM_SQL})"
)
