"""Command-line interface. Each job is a library function whose parameters are exposed as subcommand options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import ConfigError, require
from tillwise.experiments import check
from tillwise.models.saving import batch_score
from tillwise.plans import (
    experiments,
    pricing,
    profiles,
    ranking,
    recommend,
    search,
    uplift,
)
from tillwise.pricing import jobs as pricing_jobs
from tillwise.recommend import jobs as recommender_jobs
from tillwise.search import jobs as search_jobs
from tillwise.session import build_session
from tillwise.sources.files import write_table
from tillwise.sources.tables import read_parquet
from tillwise.streaming import (
    bandit_state,
    dynamic_pricing,
    offer_history,
    sequential_test,
)
from tillwise.uplift import campaign, targeting


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


ANALYSES = get_public_functions(
    experiments, uplift, ranking, search, recommend, pricing, profiles
)


def analyse(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in analysis on a directory of Parquet tables; some also write models and reports to `output`."""
    require(
        name in ANALYSES, f"unknown analysis {name!r}; choose from {sorted(ANALYSES)}"
    )
    accepts_output = "output" in inspect.signature(ANALYSES[name]).parameters
    require(
        accepts_output or output is None,
        f"{name} writes nothing but its result; use --result",
    )
    return ANALYSES[name](
        spark, data_dir, **({"output": output} if accepts_output else {})
    )


def score(spark: SparkSession, model: str, table: str) -> DataFrame:
    """Score a Parquet table with the latest model version saved in a directory."""
    return batch_score(read_parquet(spark, table), model)


JOBS = {
    "analyse": analyse,
    "score": score,
    "check-experiments": check.check_experiments,
    "check-experiments-stratified": check.check_experiments_stratified,
    "campaign": campaign.run_task,
    "target-campaign": targeting.target_next_campaign,
    "similar-titles": recommender_jobs.find_similar_titles,
    "recommend-artists": recommender_jobs.recommend_artists,
    "blend-lists": recommender_jobs.blend_artist_lists,
    "suggest-friends": recommender_jobs.suggest_friends,
    "train-ranker": search_jobs.train_ranker,
    "train-language": search_jobs.train_language_model,
    "update-index": search_jobs.update_index,
    "nearest-questions": search_jobs.nearest_questions,
    "search": search_jobs.answer_queries,
    "promo-report": pricing_jobs.promo_report,
    "competitor-report": pricing_jobs.competitor_report,
    "seasonal-forecast": pricing_jobs.seasonal_forecast_job,
    "trend-forecast": pricing_jobs.trend_forecast_job,
    "stacked-forecast": pricing_jobs.stacked_forecast_job,
    "recursive-forecast": pricing_jobs.recursive_forecast_job,
    "contextual-bandit": pricing_jobs.contextual_bandit_job,
    "value-flats": pricing_jobs.flat_valuation_job,
    "train-pricing": dynamic_pricing.train_pricing_model,
    "stream-pricing": dynamic_pricing.price_requests,
    "stream-offers": offer_history.update_offer_history,
    "stream-bandits": bandit_state.update_bandit_state,
    "stream-tests": sequential_test.update_sequential_tests,
}
_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Build `add_argument` kwargs from a parameter's first non-None annotated type. Complex types are parsed as JSON."""
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Sequence:
        return {
            **kwargs,
            "nargs": "+",
            "type": _PARSERS.get(get_args(param_type)[0], json.loads),
        }
    return {**kwargs, "type": _PARSERS.get(param_type, json.loads)}


def _add_command(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_get_argparse_kwargs(parameter)
        )
    subparser.add_argument(
        "--result",
        help="write the returned table to this new path as Parquet instead of showing it",
    )
    subparser.set_defaults(job=job)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Run a Spark job. Paths may be any Hadoop URI."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    except (ConfigError, FileNotFoundError) as error:
        parser.exit(2, f"tillwise: {error}\n")
    if result_df is not None and result_path:
        write_table(result_df, result_path)
    elif result_df is not None:
        result_df.show()
