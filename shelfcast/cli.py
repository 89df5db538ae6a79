"""Command-line interface. Run with ``python -m shelfcast <command> ...`` or ``spark-submit``."""

import argparse
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from shelfcast.jobs import raw_files, stored_tables
from shelfcast.models.deep_forest import DEEP_FOREST
from shelfcast.models.exact_tree import EXACT_TREE
from shelfcast.models.forecaster import RECIPES, Recipe
from shelfcast.operators.encoding import LOW_TAIL_FALLBACK, MATCHED_FALLBACK
from shelfcast.queries.catalog import all_queries
from shelfcast.sources.outputs import require_separate, write_table

_ARGUMENTS = {
    "training_path": {"help": "CSV files of past sales, or a line archive of them"},
    "scoring_path": {
        "help": "CSV files of the rows to predict, or a line archive of them"
    },
    "history_path": {"help": "Parquet table of past sales"},
    "requests_path": {"help": "Parquet table of the rows to predict"},
    "revisions_path": {"help": "Parquet table of late and corrected rows"},
    "predictions_path": {
        "help": "CSV file or folder with the header id,Demanda_uni_equil"
    },
    "actuals_path": {
        "help": "Parquet table of the sales that followed, with the id as row_id"
    },
    "tables_path": {"help": "folder that holds each table as <name>.parquet"},
    "model_path": {"help": "folder of stored models"},
    "store_path": {
        "help": "folder of the stored history; the first run fills it from the table"
    },
    "output_path": {"help": "folder for the result; a rerun replaces it"},
    "--output-path": {
        "help": "write the result there as Parquet instead of showing it"
    },
    "--fallback": {
        "choices": [LOW_TAIL_FALLBACK, MATCHED_FALLBACK],
        "default": LOW_TAIL_FALLBACK,
        "help": "for unseen ids",
    },
    "--max-rows": {
        "type": int,
        "help": "read only the first so many rows of each input",
    },
    "--single-file": {
        "action": "store_true",
        "help": "make the output path one CSV file",
    },
    "--details-path": {
        "help": "also store all that the model says about each row, as Parquet"
    },
    "--show-preview": {
        "action": "store_true",
        "help": "show the first ten encoded rows",
    },
}

_MODEL_SETTINGS = {
    "max_depth": "the most splits from a root to a leaf",
    "max_bins": "the most thresholds that are tried per feature",
    "min_leaf": "the least rows in a leaf",
    "n_trees": "the number of trees",
    "seed": "the seed of noise, draws and samples",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Spark configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    command = options.pop("command")
    if settings := {
        name: options.pop(name) for name in _MODEL_SETTINGS if name in options
    }:
        options["recipe"] = _override_model_settings(
            options["recipe"], settings, parser
        )
    job(SparkSession.builder.appName(f"shelfcast {command}").getOrCreate(), **options)


def run_query(
    spark: SparkSession, name: str, tables_path: str, output_path: str | None
) -> None:
    """Run a predefined query on the tables in ``tables_path``, and show or write the result."""
    if output_path is None:
        all_queries()[name](spark, tables_path).show(truncate=False)
    else:
        require_separate(spark, output_path, tables_path)
        write_table(all_queries()[name](spark, tables_path), output_path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, description: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=description, description=description)
        command.set_defaults(job=job)
        return command

    command = add_command(
        "profile", raw_files.profile_sales, "report medians by week and by channel"
    )
    _add_arguments(command, "training_path", "output_path")

    command = add_command(
        "ingest",
        raw_files.ingest_history,
        "load training files, quarantining bad lines",
    )
    _add_arguments(command, "training_path", "output_path")

    command = add_command(
        "features", raw_files.build_quantile_features, "write 25 features per row"
    )
    _add_arguments(command, "training_path", "scoring_path", "output_path")
    _add_arguments(command, "--fallback", "--max-rows")

    command = add_command(
        "forecast", raw_files.forecast_files, "fit a model on CSV files and predict"
    )
    _add_recipe_options(
        command, RECIPES | {"exact_tree": EXACT_TREE, "deep_forest": DEEP_FOREST}
    )
    _add_arguments(command, "training_path", "scoring_path", "output_path")
    _add_arguments(
        command, "--max-rows", "--single-file", "--show-preview", "--details-path"
    )

    command = add_command(
        "train", stored_tables.train, "fit a model and store it with its encoding"
    )
    _add_recipe_options(command, RECIPES)
    _add_arguments(command, "history_path", "model_path")

    command = add_command(
        "score", stored_tables.score, "predict with the newest stored model"
    )
    _add_arguments(
        command, "model_path", "requests_path", "output_path", "--single-file"
    )

    command = add_command(
        "review", stored_tables.review_forecast, "report the errors of past predictions"
    )
    _add_arguments(command, "predictions_path", "actuals_path", "output_path")

    command = add_command(
        "merge", stored_tables.merge_revisions, "merge revisions into a stored history"
    )
    _add_arguments(command, "history_path", "revisions_path", "store_path")

    command = add_command(
        "refresh", stored_tables.refresh_statistics, "merge, and update the encoding"
    )
    _add_arguments(command, "history_path", "revisions_path", "store_path")

    command = add_command("query", run_query, "run a ready-made query")
    query_names = list(all_queries())
    command.add_argument(
        "name", choices=query_names, metavar="name", help=", ".join(query_names)
    )
    _add_arguments(command, "tables_path", "--output-path")
    return parser


def _add_arguments(command: argparse.ArgumentParser, *names: str) -> None:
    for name in names:
        command.add_argument(name, **_ARGUMENTS[name])


def _add_recipe_options(command: argparse.ArgumentParser, recipes: Mapping) -> None:
    def parse_recipe(name: str):
        if name not in recipes:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(recipes)}")
        return recipes[name]

    command.add_argument("recipe", type=parse_recipe, help=", ".join(recipes))
    for name, help_text in _MODEL_SETTINGS.items():
        command.add_argument(
            _option_flag(name), type=int, default=argparse.SUPPRESS, help=help_text
        )


def _override_model_settings(
    recipe, settings: Mapping[str, int], parser: argparse.ArgumentParser
):
    """Copy ``recipe`` with hyperparameter overrides. Unsupported settings cause a usage error."""
    if isinstance(recipe, Recipe):
        return replace(
            recipe, learner=_override_model_settings(recipe.learner, settings, parser)
        )
    for name in settings.keys() - {field.name for field in fields(recipe)}:
        parser.error(f"{_option_flag(name)} does not apply to this model")
    return replace(recipe, **settings)


def _option_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
