from __future__ import annotations

from collections import Counter

from kickstand.schema import DECLARED_TYPES, RULES, STAR_TABLES, RuleKind


def test_star_schema_declares_all_columns_rules_and_defaults():
    fields = [field for table in STAR_TABLES.values() for field in table.fields]
    assert len(fields) == 68
    assert sum(field.default is not None for field in fields) == 12
    assert Counter(rule.kind for rule in RULES) == {
        RuleKind.NOT_NULL: 56,
        RuleKind.PRIMARY_KEY: 9,
        RuleKind.UNIQUE: 9,
        RuleKind.FOREIGN_KEY: 12,
        RuleKind.RANGE: 16,
        RuleKind.DOMAIN: 5,
        RuleKind.LENGTH: 1,
        RuleKind.DATE_ORDER: 2,
    }


def test_column_types_are_consistent_across_tables():
    dtypes = {
        (field.name, field.type)
        for table in STAR_TABLES.values()
        for field in table.fields
    }
    assert len(dtypes) == len(dict(dtypes))


def test_declared_types_match_sample_files(spark, samples):
    for name, types in DECLARED_TYPES.items():
        sample_df = spark.read.parquet(str(samples / "sf0.001" / f"{name}.parquet"))
        assert sample_df.dtypes == list(types.items())
