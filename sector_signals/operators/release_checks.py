"""Data quality checks for raw registry releases, aggregated per snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, lower

from sector_signals.functions.numbers import parse_finite_double, sum_if
from sector_signals.functions.text import strip
from sector_signals.vocabulary import SIZE_SPELLINGS, STATUSES


def audit_release_quality(
    establishments: DataFrame, companies: DataFrame, known_companies: DataFrame
) -> DataFrame:
    """Return data quality metrics as a row count ``n`` per ``table_name``, snapshot and ``measure``."""
    code = col("cnae_fiscal_principal")
    establishment_checks = {
        "padded_code": code.rlike(r"\A[0-9]{1,6}\z"),
        "bad_code": _fails_check(code.rlike(r"\A[0-9]{1,7}\z")),
        "bad_status": _fails_check(col("situacao_cadastral").isin(*STATUSES)),
        "bad_start": _fails_check(col("data_inicio_atividade") <= col("data")),
    }
    valid_sizes = [
        spelling for spellings in SIZE_SPELLINGS.values() for spelling in spellings
    ]
    company_checks = {
        "bad_capital": parse_finite_double(col("capital_social")).isNull(),
        "unknown_size": _fails_check(strip(lower("porte")).isin(valid_sizes)),
    }
    company_keys = (
        known_companies.select("cnpj_basico").distinct().withColumn("known", lit(True))
    )
    orphan_counts = (
        establishments.groupBy("data", "cnpj_basico")
        .count()
        .join(company_keys, "cnpj_basico", "left")
        .groupBy("data")
        .agg(sum_if(col("known").isNull(), "count").alias("no_company"))
    )
    establishment_counts = _count(
        establishments, "establishment_id", establishment_checks
    ).join(orphan_counts, "data")
    return _unpivot_counts(establishment_counts, "establishments").union(
        _unpivot_counts(_count(companies, "cnpj_basico", company_checks), "companies")
    )


def _fails_check(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _count(df: DataFrame, key: str, checks: dict[str, Column]) -> DataFrame:
    return df.groupBy("data").agg(
        count("*").alias("rows"),
        (count("*") - count_distinct(key)).alias("surplus"),
        *[count_if(is_violation).alias(name) for name, is_violation in checks.items()],
    )


def _unpivot_counts(counts: DataFrame, table_name: str) -> DataFrame:
    return counts.unpivot("data", None, "measure", "n").select(
        lit(table_name).alias("table_name"), "*"
    )
