"""CLI for the churn job: ``python -m ebbwatch --input PATH --output FOLDER``."""

import argparse
import datetime as dt
from collections.abc import Sequence

from ebbwatch.horizons import SUPPORTED_STEPS, TWO_MONTHS, Horizon
from ebbwatch.models.tuning import DEFAULT_SEARCH, SearchSpace
from ebbwatch.plans.churn_job import INPUT_FORMATS, STAGES, ChurnJob
from ebbwatch.session import configure_logging, get_or_create_session


def year_month(text: str) -> dt.date | None:
    """Parse YYYY-MM as the first day of that month, or return None for ``latest``."""
    return None if text == "latest" else dt.date.fromisoformat(f"{text}-01")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the churn job."""
    parser = argparse.ArgumentParser(
        prog="ebbwatch",
        description="Train churn models and publish their predictions. Run it again to resume.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.add_argument("--input", required=True, help="file or folder of monthly rows")
    parser.add_argument("--output", required=True, help="folder for all results")
    parser.add_argument(
        "--format", choices=INPUT_FORMATS, default="parquet", help="input format"
    )
    parser.add_argument(
        "--horizons",
        type=int,
        nargs="+",
        choices=SUPPORTED_STEPS,
        default=[TWO_MONTHS.steps],
        help="how many months ahead to predict",
    )
    parser.add_argument(
        "--last-month",
        type=year_month,
        default="latest",
        help="YYYY-MM in which the history ends, or 'latest'; the splits are counted back from it",
    )
    parser.add_argument(
        "--not-features",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="columns to publish without learning from them, such as free text",
    )
    parser.add_argument(
        "--named-plans",
        action="store_true",
        help="keep plans as text with a count each; needed for five or more plans",
    )
    parser.add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1], help="last stage"
    )
    search_group = parser.add_argument_group("search space")
    for flag, arg_type, default, description in (
        (
            "--learning-rates",
            float,
            DEFAULT_SEARCH.learning_rates,
            "weights of each new tree",
        ),
        ("--max-depths", int, DEFAULT_SEARCH.max_depths, "depth limits of a tree"),
        ("--trees", int, DEFAULT_SEARCH.trees, "numbers of trees"),
    ):
        search_group.add_argument(
            flag,
            type=arg_type,
            nargs="+",
            default=default,
            help=f"{description} to try",
        )
    search_group.add_argument(
        "--folds", type=int, default=DEFAULT_SEARCH.folds, help="number of folds"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the churn job, validating arguments before starting a session or writing output."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        search_space = SearchSpace(
            tuple(args.learning_rates),
            tuple(args.max_depths),
            tuple(args.trees),
            args.folds,
        )
    except ValueError as error:
        parser.error(str(error))
    last_month = args.last_month
    horizons = [
        Horizon(steps, last_month) if last_month else steps for steps in args.horizons
    ]
    configure_logging()
    options = args.format, search_space, args.not_features, args.named_plans
    job = ChurnJob(get_or_create_session(), args.input, args.output, *options)
    job.run(horizons, args.stop_after)
