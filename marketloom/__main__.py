"""CLI entry point. Run ``python -m marketloom JOB --output FOLDER ...`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.customers.personas import PersonaMatcher
from marketloom.customers.segments import DEFAULT_NUM_SEGMENTS
from marketloom.leads.models import FOREST_TREES, SEARCH_TRIALS
from marketloom.plans import (
    exploration,
    lead_conversion,
    merges,
    recommender,
    recommender_selection,
    segmentation,
)
from marketloom.plans.ingest import LAYOUTS, ingest, load_source
from marketloom.ratings.prepare import MIN_PRODUCT_RATINGS, MIN_USER_RATINGS
from marketloom.settings import build_session
from marketloom.sources.tables import read_stream
from marketloom.streaming.leads import score_submissions
from marketloom.streaming.ratings import track_daily_ratings, track_product_ratings
from marketloom.streaming.segments import track_segments

_OPTIONS = {
    "output": {"required": True, "help": "folder for the job's tables and models"},
    "tables": {
        "required": True,
        "help": "folder that holds the source tables as NAME.parquet",
    },
    "subjects": {
        "nargs": "+",
        "choices": exploration.SUBJECTS,
        "default": exploration.SUBJECTS,
    },
    "kind": {
        "required": True,
        "choices": list(LAYOUTS),
        "help": "the table that the lines belong to",
    },
    "lines": {
        "required": True,
        "help": "folder of delivered text files, or a .parquet table of their lines",
    },
    "limit": {"type": int, "help": "read only this many lines"},
    "customers": {
        "required": True,
        "help": "a .parquet table, or a folder of tab-separated files",
    },
    "leads": {"required": True, "help": "a .parquet table, or a folder of CSV files"},
    "ratings": {
        "required": True,
        "help": "a .parquet table, or for batch jobs a folder of headerless CSV files",
    },
    "updates": {"required": True, "help": "Parquet table of newer customer records"},
    "submissions": {"required": True, "help": "Parquet table of open leads"},
    "personas": {"help": "Parquet table of the named segments"},
    "model": {"required": True, "help": "folder of a model that an earlier job saved"},
    "requests": {"required": True, "help": "Parquet table of the pairs to estimate"},
    "segments": {"type": int, "default": DEFAULT_NUM_SEGMENTS},
    "trials": {
        "type": int,
        "default": SEARCH_TRIALS,
        "help": "forest settings to try; 0 skips the search",
    },
    "trees": {"type": int, "default": FOREST_TREES},
    "seed": {"type": int, "default": 42},
    "min-user": {
        "type": int,
        "default": MIN_USER_RATINGS,
        "help": "ratings that a user needs",
    },
    "min-product": {
        "type": int,
        "default": MIN_PRODUCT_RATINGS,
        "help": "ratings that a product needs",
    },
    "interval": {
        "help": "keep polling, for example every '1 minute'; by default stop when caught up"
    },
    "files-per-batch": {"type": int},
}

_JOBS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame], tuple[str, ...]]
] = {}


def _register_job(name: str, *options: str) -> Callable:
    def decorator(job_fn: Callable) -> Callable:
        _JOBS[name] = job_fn, (*options, "output")
        return job_fn

    return decorator


@_register_job("ingest", "kind", "lines", "limit")
def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate raw input lines and write the accepted and quarantined records."""
    return (
        ingest(spark, args.lines, LAYOUTS[args.kind], args.output, args.limit)
        .verdicts()
        .groupBy("verdict")
        .count()
    )


@_register_job("explore", "tables", "subjects")
def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the exploratory analysis reports."""
    return exploration.profile_reports_run(
        spark, args.tables, args.output, args.subjects
    )


@_register_job("segment", "customers", "personas", "segments", "seed")
def _segment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Segment customers and write the customer file, the reports and the model."""
    personas = args.personas and load_source(
        spark, args.personas, "personas", args.output
    )
    segmented = segmentation.run_segmentation(
        spark, args.customers, args.output, personas, args.segments, args.seed
    )
    return segmented.groupBy("segment", "segment_name").count().orderBy("segment")


@_register_job("segment-new-customers", "customers", "lines", "model")
def _segment_new_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign incoming customers to segments using a saved model."""
    profiles = load_source(
        spark, args.customers, "customer_profiles", f"{args.output}/history"
    )
    segmented = segmentation.segment_new_customers(
        spark, profiles, args.lines, args.model, args.output
    )
    return segmented.groupBy("segment", "is_new").count().orderBy("segment", "is_new")


@_register_job("train-leads", "leads", "trials", "trees", "seed")
def _train_leads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune, save and compare the conversion models."""
    return lead_conversion.run_lead_conversion(
        spark, args.leads, args.output, args.trials, args.trees, args.seed
    )


@_register_job("score-leads", "submissions", "model")
def _score_leads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank open leads with a saved model."""
    submissions = load_source(spark, args.submissions, "open_leads", args.output)
    return lead_conversion.score_open_leads(
        spark, submissions, args.model, args.output
    ).orderBy("rank")


@_register_job("profile-leads", "leads", "seed")
def _profile_leads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the leads in each priority band."""
    return lead_conversion.profile_likely_leads(
        spark, args.leads, args.output, args.seed
    )


@_register_job("select-recommender", "ratings")
def _select_recommender(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the three recommenders and select the best one."""
    return recommender_selection.select_recommender(spark, args.ratings, args.output)


@_register_job("answer-requests", "requests", "ratings", "model")
def _predict_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict the requested ratings with a saved matrix factorization model."""
    requests = load_source(spark, args.requests, "rating_requests", args.output)
    return recommender.answer_from_saved_model(
        spark, requests, args.ratings, args.model, args.output
    )


@_register_job("train-recommenders", "ratings", "min-user", "min-product")
def _train_recommenders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and compare the recommenders."""
    return recommender.run_recommender(
        spark, args.ratings, args.output, args.min_user, args.min_product
    )


@_register_job("refresh-recommendations", "ratings", "lines", "min-user", "min-product")
def _refresh_recommendations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new ratings, retrain and overwrite the cached recommendations. Intended to run nightly."""
    ratings = load_source(spark, args.ratings, "ratings", f"{args.output}/history")
    return recommender.refresh_recommendations(
        spark, ratings, args.lines, args.output, args.min_user, args.min_product
    )


@_register_job("merge-customers", "customers", "updates")
def _upsert_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert newer records into the customer table."""
    profiles = load_source(spark, args.customers, "customer_profiles", args.output)
    updates = load_source(spark, args.updates, "customer_updates", args.output)
    return (
        merges.merge_customer_updates(spark, profiles, updates, args.output)
        .read()
        .groupBy("outcome")
        .count()
    )


@_register_job("merge-ratings", "ratings", "lines")
def _upsert_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert incoming ratings into the ratings table."""
    ratings = load_source(spark, args.ratings, "ratings", f"{args.output}/history")
    return (
        merges.merge_rating_deliveries(spark, ratings, args.lines, args.output)
        .read()
        .groupBy("outcome")
        .count()
    )


@_register_job(
    "stream-segments", "updates", "customers", "personas", "interval", "files-per-batch"
)
def _stream_segments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update segment assignments from a stream of customer updates."""
    if not args.personas:
        raise SystemExit("stream-segments needs --personas")
    profiles = load_source(spark, args.customers, "customer_profiles", args.output)
    personas = load_source(spark, args.personas, "personas", args.output)
    matcher = PersonaMatcher.fit_once(profiles, personas, f"{args.output}/matcher")
    updates = read_stream(spark, args.updates, "customer_updates", args.files_per_batch)
    return track_segments(updates, matcher, args.output, args.interval).read()


@_register_job("stream-leads", "submissions", "model", "interval", "files-per-batch")
def _stream_leads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score lead submissions as they arrive."""
    submissions = read_stream(
        spark, args.submissions, "open_leads", args.files_per_batch
    )
    return score_submissions(submissions, args.model, args.output, args.interval).read()


@_register_job("stream-products", "ratings", "interval", "files-per-batch")
def _stream_product_stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the rating count and average for each product."""
    ratings = read_stream(spark, args.ratings, "ratings", args.files_per_batch)
    return track_product_ratings(ratings, args.output, args.interval).read()


@_register_job("stream-days", "ratings", "interval", "files-per-batch")
def _stream_daily_stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the daily rating aggregates."""
    ratings = read_stream(spark, args.ratings, "ratings", args.files_per_batch)
    return track_daily_ratings(ratings, args.output, args.interval).read()


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketloom")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (job_fn, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job_fn.__doc__, description=job_fn.__doc__
        )
        subparser.set_defaults(run=job_fn)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("marketloom").setLevel(logging.INFO)
    args.run(build_session(f"marketloom {args.job}"), args).show(truncate=False)


if __name__ == "__main__":
    main()
