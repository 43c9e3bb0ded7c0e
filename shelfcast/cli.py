"""Command-line interface. Training commands use the full training budget unless ``--quick`` is passed."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from shelfcast.plans import (
    blending,
    corrections,
    csv_deliveries,
    diagnostics,
    ensemble,
    features,
    further_columns,
    promotion,
    repair,
    saved_model,
    training,
)
from shelfcast.plans.settings import FULL_SETTINGS, QUICK_SETTINGS
from shelfcast.session import start_session
from shelfcast.streaming import lookups, monitoring, scoring
from shelfcast.streaming.runner import AVAILABLE_NOW, TriggerConfig

COMMANDS: dict[str, tuple[Callable, str]] = {
    "predict": (
        ensemble.predict_ensemble,
        "run the whole forecast from tables to a prediction table",
    ),
    "predict-csv": (
        csv_deliveries.predict_from_csv_files,
        "run the whole forecast from CSV files to CSV files",
    ),
    "predict-wide-csv": (
        further_columns.predict_with_extra_columns,
        "the same, using further numeric columns too",
    ),
    "baseline-csv": (
        csv_deliveries.baseline_from_csv,
        "forecast by category and outlet type alone, from CSV files",
    ),
    "load-csv": (
        csv_deliveries.load_csv_files,
        "load CSV files into a typed table and quarantine malformed lines",
    ),
    "repair": (
        repair.repair_rows,
        "write the rows with gaps filled and spellings unified",
    ),
    "features": (features.build_features, "write the table of 56 features"),
    "tune": (training.tune_boosted_trees, "search for the best boosted-tree settings"),
    "train": (
        training.train_base_models,
        "cross-validate the five learners and report their errors",
    ),
    "evaluate": (
        ensemble.holdout_evaluation,
        "measure the whole forecast on withheld training rows",
    ),
    "blend": (
        blending.blend_and_publish,
        "blend a log of fold predictions and deliver the result as CSV",
    ),
    "intervals": (
        blending.prediction_intervals,
        "blend a log of fold predictions and give each result a range",
    ),
    "importance": (
        diagnostics.feature_importance,
        "rank the features by the error that shuffling each adds",
    ),
    "drift": (
        diagnostics.feature_drift_report,
        "compare each feature between training and scoring rows",
    ),
    "retrain": (
        promotion.retrain_and_promote,
        "retrain on the corrected rows and keep the better model",
    ),
    "fit": (saved_model.fit_model, "fit a model on the training table and save it"),
    "score": (saved_model.score_batch, "score the scoring table with a saved model"),
    "merge-updates": (
        corrections.upsert_training_rows,
        "merge late and corrected rows into a stored training table",
    ),
    "stream-score": (scoring.score_stream, "score arriving rows with a saved model"),
    "stream-encode": (
        scoring.stream_encode_scoring_rows,
        "encode arriving rows by smoothed mean sales",
    ),
    "stream-lookup": (
        lookups.stream_target_table,
        "keep the sales lookup by item and outlet type current",
    ),
    "stream-corrections": (
        lookups.stream_refresh_item_encoding,
        "keep the item sales lookup right under corrections",
    ),
    "stream-errors": (
        monitoring.stream_fold_errors,
        "follow each fit's held-out error as its predictions arrive",
    ),
}

# Maps job parameter names to their command-line flag and argparse options.
OPTIONS = {
    "data_dir": (
        "--data",
        {"required": True, "help": "folder that holds the input tables"},
    ),
    "train_path": (
        "--train",
        {"required": True, "help": "labelled CSV file, or folder of such files"},
    ),
    "score_path": (
        "--score",
        {"required": True, "help": "unlabelled CSV file, or folder of such files"},
    ),
    "model_dir": ("--model", {"required": True, "help": "folder of the saved model"}),
    "output_dir": (
        "--output",
        {"required": True, "help": "folder for the results; give it again to resume"},
    ),
    "multiline": (
        "--multiline",
        {"action": "store_true", "help": "let quoted fields hold line breaks"},
    ),
    "settings": (
        "--quick",
        {
            "action": "store_const",
            "const": QUICK_SETTINGS,
            "default": FULL_SETTINGS,
            "help": "train just enough to try the job out",
        },
    ),
    "pace": (
        "--poll-seconds",
        {
            "type": lambda seconds: TriggerConfig(poll_seconds=int(seconds)),
            "default": AVAILABLE_NOW,
            "metavar": "SECONDS",
            "help": "keep looking for new files, in place of ending once caught up",
        },
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Forecast item-by-outlet sales on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, summary) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters:
            if parameter in OPTIONS:
                flag, option_kwargs = OPTIONS[parameter]
                subparser.add_argument(flag, dest=parameter, **option_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    job = args.pop("job")
    job(start_session(), **args)
