"""Feature, scaling and sampling jobs for the study and triage models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise import presets as P
from casewise.operators import features, sampling
from casewise.plans.common import case_reports, cut_lineage
from casewise.plans.study import study_silver


def study_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.study_features(study_silver(spark, tables_dir, *features.STUDY_INPUTS))


def minmax_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = cut_lineage(features.study_raw_features(
        study_silver(spark, tables_dir, *features.STUDY_INPUTS)))
    return features.minmax_scale(raw, P.STUDY_FEATURES)


def stratified_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.stratified_split(study_features(spark, tables_dir), "target", 0.2, 42)


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.stratified_folds(study_features(spark, tables_dir), "target", 5, 42)


def triage_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.triage_features(case_reports(spark, tables_dir))


def replicate_by_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.replicate_by_weight(triage_features(spark, tables_dir))
