"""Claims extracts for others, without what identifies members."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cleansing import strict_date
from claimlake.plans import silver
from claimlake.plans.claims import report_claims_from_raw
from claimlake.plans.reports import completed_years

_BLOCK = 64  # bytes that SHA-256 takes in at a time
OLDEST_AGE = 90


def keyed_token(value: Column | str, secret: str) -> Column:
    """HMAC-SHA256 of a text under ``secret``, in hexadecimal; NULL stays NULL.

    Equal texts have equal tokens under one secret. Without the secret, a
    token can't be tied to its text, even by someone who tries all texts.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = (F.col(value) if isinstance(value, str) else value).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def without_identifiers(claims: DataFrame, members: DataFrame, secret: str) -> DataFrame:
    """One row per claim with tokens for its own and its member's id, the year, the member's age and state.

    Ages above 90 are given as 90. Tokens of claims and members differ even
    for equal ids. The secret becomes part of the query's plan, so keep plans
    and event logs as safe as the secret.
    """
    known = members.select("MemberID", strict_date("DateOfBirth").alias("born"), "State")
    age = completed_years(F.col("born"), F.col("ClaimDate"))
    return claims.join(known, "MemberID", "left").select(
        keyed_token(F.concat(F.lit("claim "), "ClaimID"), secret).alias("claim_token"),
        keyed_token(F.concat(F.lit("member "), "MemberID"), secret).alias("member_token"),
        "ProviderID",
        F.year("ClaimDate").alias("claim_year"),
        F.when(age >= 0, F.least(age, F.lit(OLDEST_AGE))).cast("int").alias("age"),
        "State",
        "Status",
        "Amount",
        "ICD10Codes",
        "CPTCodes",
    )


def deidentified_claims_extract(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """A claims extract for researchers without direct identifiers, exact dates or free text of members.

    Give the same ``secret`` to let tokens be matched between extracts;
    without one, a new secret is drawn and not kept.
    """
    claims, members = report_claims_from_raw(spark, data_dir), silver.silver_members(spark, data_dir)
    return without_identifiers(claims, members, secret or secrets.token_hex(32))
