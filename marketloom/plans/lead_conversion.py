"""Train, save and compare conversion models on historical leads, and rank open leads with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.leads.models import (
    FOREST_TREES,
    SEARCH_TRIALS,
    ForestSetting,
    LeadModel,
    LeadStudy,
)
from marketloom.leads.profile import band_profile
from marketloom.operators.classification import METRICS, priority_band
from marketloom.plans.exploration import lead_reports, rounded, write_reports
from marketloom.plans.ingest import load_source
from marketloom.runtime import new_scratch_path, materialize, run_concurrently
from marketloom.sources.store import Table
from marketloom.sources.tables import read_table


def run_lead_conversion(
    spark: SparkSession,
    leads: DataFrame | str,
    output: str,
    trials: int = SEARCH_TRIALS,
    trees: int = FOREST_TREES,
    seed: int = 42,
) -> DataFrame:
    """Tune, save and compare a pruned tree and a forest on leads from a DataFrame or a path of CSV files.

    The models are saved to ``models/decision_tree`` and ``models/random_forest`` under ``output``. If ``trials`` is 0,
    the forest uses its default hyperparameters.
    """
    study = LeadStudy.of(load_source(spark, leads, "leads", output), seed)

    def train_tree() -> LeadModel:
        pruning_path = study.pruning_path()
        tree = study.pruned_tree(path=pruning_path).save(
            f"{output}/models/decision_tree"
        )
        write_reports(
            spark,
            output,
            {
                "tree_pruning_curve": lambda: pruning_path.curve,
                "tree_rules": tree.rules,
            },
        )
        return tree

    def train_forest() -> LeadModel:
        params = ForestSetting(trees=trees)
        if trials:
            search_results, params = study.search_forests(trials, params)
            Table(spark, f"{output}/forest_search").replace(search_results)
        return study.forest(params).save(f"{output}/models/random_forest")

    def write_exploration_reports() -> None:
        write_reports(spark, output, lead_reports(study.prepared.leads.df))

    forest, tree, _ = run_concurrently(
        spark, train_forest, train_tree, write_exploration_reports
    )
    evaluation = study.tally({"decision_tree": tree, "random_forest": forest})
    count_exprs = ("tp + fp + fn + tn AS test_leads", "tp + fn AS test_converted")
    comparison = materialize(
        evaluation.metrics().selectExpr(
            "model", *count_exprs, "tp", "fp", "fn", "tn", *METRICS
        )
    )
    reports = {
        "model_comparison": lambda: rounded(comparison),
        "roc_curves": evaluation.roc_curve,
        "precision_recall_curves": evaluation.pr_curve,
        "confusion_matrices": evaluation.confusion_matrix,
        "class_reports": evaluation.class_report,
        "priority_bands": evaluation.priority_bands,
        "feature_importances": forest.importances,
    }
    write_reports(spark, output, reports, as_csv=["model_comparison"])
    return comparison


def score_open_leads(
    spark: SparkSession, submissions: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Rank open leads with a saved tree or forest, and write the result to ``ranked_leads`` under ``output``."""
    ranked = LeadModel.load(spark, model_path).rank_open_leads(submissions)
    return Table(spark, f"{output}/ranked_leads").replace(ranked).read()


def profile_likely_leads(
    spark: SparkSession, leads: DataFrame | str, output: str, seed: int = 42
) -> DataFrame:
    """Assign held-out leads to priority bands by forest score, and write ``scored_leads`` and ``band_profile``."""
    study = LeadStudy.of(load_source(spark, leads, "leads", output), seed)
    band_expr = f"{priority_band('probability')} AS band"
    scores = study.test_scores(study.forest()).selectExpr(
        "lead_id", "probability", band_expr
    )
    scored_table = Table(spark, f"{output}/scored_leads").replace(
        study.prepared.leads.df.join(scores, "lead_id")
    )
    return (
        Table(spark, f"{output}/band_profile")
        .replace(band_profile(scored_table.read()))
        .read()
    )


def likely_lead_profile_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the profiling job on the source tables, and return a profile comparing likely leads with the rest."""
    return profile_likely_leads(
        spark,
        read_table(spark, folder, "leads"),
        output or new_scratch_path(spark, "profile"),
    )


def lead_conversion_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the lead conversion job on the source tables, and return both models' metrics on the held-out leads."""
    return run_lead_conversion(
        spark,
        read_table(spark, folder, "leads"),
        output or new_scratch_path(spark, "leads"),
    )


def open_leads_score(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a forest on historical leads, then rank the open leads with the saved model."""
    output = output or new_scratch_path(spark, "open-leads")
    model_path = f"{output}/models/random_forest"
    LeadStudy.of(read_table(spark, folder, "leads")).forest().save(model_path)
    return score_open_leads(
        spark, read_table(spark, folder, "open_leads"), model_path, output
    )
