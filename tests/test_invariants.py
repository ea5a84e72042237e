"""Invariants: results do not depend on partitioning or row order; text plans stay on the JVM."""

import os

from pyspark.sql import functions as F

from spamsift.operators import corpus as cp
from spamsift.plans import search
from spamsift.plans.model_data import prepare_model_data
from spamsift.sources.landed import read_landed_lines


def _lines(spark, data_root, parts=None):
    lines = read_landed_lines(spark, os.path.join(data_root, "sf0.001", "sms_lines.parquet"))
    if parts:
        lines = lines.repartition(parts).orderBy(F.rand(seed=parts))
    return lines


def test_split_vocabulary_and_trials_ignore_partitioning(spark, data_root, stop_words):
    runs = []
    for parts in (None, 5):
        md = prepare_model_data(_lines(spark, data_root, parts), stop_words)
        split = sorted((r.file_name, r.line_no, r.is_test) for r in md.rows.collect())
        trials = search.naive_bayes_trials(md, "counts", [700, 1000], [5, 15], [1.0, 4.2])
        runs.append((split, trials))
    assert runs[0] == runs[1]
    split = runs[0][0]
    assert len({(f, n) for f, n, _t in split}) == len(split)


def test_corpus_plan_has_no_python(spark, data_root, stop_words):
    corpus = cp.prepare_corpus(_lines(spark, data_root), stop_words)
    plan = corpus._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("sender" not in line for line in scans)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_grid_scoring_shuffles_only_setting_counts(spark, data_root, stop_words):
    from spamsift.operators import naive_bayes as nb
    md = prepare_model_data(_lines(spark, data_root), stop_words)
    groups = search._vocab_groups(md, [700, 800], [5], [1.0, 2.0], "multinomial", "all")
    plan = _plan(nb.grid_counts(md.test, groups))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("MapInPandas")
    assert "hashpartitioning(group_no" in plan


def test_count_features_reuse_line_partitioning_of_the_corpus_plan(spark, data_root, stop_words):
    from spamsift.operators import features as ft
    rows = cp.labelled(cp.prepare_corpus(_lines(spark, data_root), stop_words))
    plan = _plan(ft.count_features_long(rows, ["win", ""]))
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(file_name" in plan


def test_jobs_on_test_rows_read_their_folder_and_columns_only(spark, data_root, stop_words):
    md = prepare_model_data(_lines(spark, data_root), stop_words)
    plan = _plan(md.test.select("label"))
    assert "PartitionFilters: [isnotnull(is_test" in plan and "ReadSchema: struct<label:int>" in plan
