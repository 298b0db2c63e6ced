"""The commands' arguments."""

import json
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterable

from versegate.cli import commands
from versegate.functions.vectors import EMBEDDING_DIMENSION
from versegate.models.classifiers import FAMILIES
from versegate.models.word_vectors import SkipGram
from versegate.operators.decisions import RULES
from versegate.operators.sampling import SMALL_SAMPLE_FRACTION
from versegate.operators.terms import MIN_DOCUMENT_FREQUENCY
from versegate.plans.chain import STAGES
from versegate.plans.comparison import COMPARED_REPRESENTATIONS, SAMPLE_FRACTIONS
from versegate.plans.resources import (
    DETECTORS,
    REPRESENTATIONS,
    RESOURCE_PATHS,
    TEXT_DETECTORS,
)
from versegate.queries.catalogue import QUERIES

PATH_ARGUMENT_HELP = {
    "csv": "a CSV file, or a folder of them",
    "raw": "a Parquet table of raw songs, with text and explicit",
    "corpus": "the output of merge, or the table of a corpus stream",
    "train": "a Parquet table of prepared training songs, with text and label",
    "test": "a Parquet table of prepared test songs, with text and label",
    "input": "a Parquet table of prepared songs or, for a rule, of a classifier's answers",
    "predictions": "a Parquet table with model, song_id, label, prediction and score",
    "features": "the output folder of the features command",
    "trained": "the output folder of a training",
    "pattern": "a glob that matches metrics folders",
    "landing": "the folder in which new files land",
    "output": "where the results go",
}

AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    """The parser of all commands. Its result holds the chosen one's function as ``run``."""
    parser = ArgumentParser(
        "versegate", description="Decide whether song lyrics are explicit."
    )
    choices = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    shared = _build_shared_parser()

    def add(run: Callable, *paths: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = run.__doc__
        command = choices.add_parser(
            name, help=summary, description=summary, parents=[shared]
        )
        for path in paths:
            command.add_argument(path, help=PATH_ARGUMENT_HELP[path])
        command.set_defaults(run=run)
        return command

    for add_group in (
        _add_preparation,
        _add_training,
        _add_inference,
        _add_reports,
        _add_streams,
    ):
        add_group(add)
    return parser


def _build_shared_parser() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    session = shared.add_argument_group("session")
    session.add_argument(
        "--master", help="by default that of spark-submit, else this machine"
    )
    session.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    resources = shared.add_argument_group(
        "what models are built from, as far as the job needs it"
    )
    for name, description in RESOURCE_PATHS.items():
        resources.add_argument(
            f"--{name.replace('_', '-')}", metavar="PATH", help=description
        )
    resources.add_argument(
        "--dimension",
        type=int,
        default=EMBEDDING_DIMENSION,
        help="the length of supplied vectors",
    )
    resources.add_argument(
        "--max-tokens",
        type=int,
        help="cut songs for heads or word lists set for such inputs",
    )
    resources.add_argument(
        "--skip-gram",
        type=_skip_gram,
        default=SkipGram(),
        metavar="KEY=VALUE,...",
        help=f"the settings of learned word vectors: {', '.join(SkipGram._fields)}",
    )
    return shared


def _add_preparation(add: AddCommand) -> None:
    chain = add(commands.chain, "csv", "output")
    chain.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    chain.add_argument(
        "--retry-delay",
        type=float,
        default=0,
        metavar="SECONDS",
        help="the wait before a retry",
    )
    chain.add_argument(
        "--afresh", action="store_true", help="do not resume a stopped run"
    )
    for command in (chain, add(commands.ingest, "csv", "output")):
        _add_csv_options(command)

    prepare = add(commands.prepare, "raw", "output")
    prepare.add_argument("--sample-size", type=int, help="keep about this many songs")
    prepare.add_argument("--split-seed", type=int, help="draw another 80 to 20 split")
    merge = add(commands.merge, "raw", "output")
    merge.add_argument(
        "--delivery", required=True, help="the name recorded with changed rows"
    )
    add(commands.snapshot, "corpus", "output")


def _add_training(add: AddCommand) -> None:
    paths = ("train", "test", "output")
    train = add(commands.train, *paths)
    train.add_argument(
        "--model", choices=[*REPRESENTATIONS, *FAMILIES], default="word2vec"
    )
    on_sample = add(commands.train_on_sample, *paths)
    on_sample.add_argument(
        "--train-fraction", type=float, default=SMALL_SAMPLE_FRACTION
    )
    on_sample.add_argument("--test-fraction", type=float)
    for command in (on_sample, add(commands.features, *paths)):
        command.add_argument(
            "--representation", choices=REPRESENTATIONS, default="encoder"
        )
    for command in (
        train,
        on_sample,
        add(commands.train_on_features, "features", "output"),
    ):
        command.add_argument(
            "--set",
            dest="settings",
            type=_parameter,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="an MLlib parameter of the classifier, such as maxIter=20",
        )
    add(commands.weigh_terms, "train", "output").add_argument(
        "--min-songs",
        type=int,
        default=MIN_DOCUMENT_FREQUENCY,
        help="leave out rarer terms",
    )
    add(commands.select_word_vectors, "train", "output").add_argument(
        "--candidate",
        dest="candidates",
        type=lambda text: (text, _skip_gram(text)),
        action="append",
        default=[],
        metavar="KEY=VALUE,...",
        help="settings to try, as for --skip-gram",
    )

    classifiers = add(commands.compare_classifiers, *paths)
    classifiers.add_argument(
        "--families", nargs="+", choices=FAMILIES, default=list(FAMILIES)
    )
    classifiers.add_argument(
        "--all-aucs",
        action="store_true",
        help="also for the models that are trained on margins",
    )
    networks = add(commands.compare_representations, *paths)
    networks.add_argument(
        "--representations",
        nargs="+",
        choices=REPRESENTATIONS,
        default=COMPARED_REPRESENTATIONS,
    )
    for command in (classifiers, networks):
        command.add_argument(
            "--at-once", type=int, default=1, help="models trained at a time"
        )
    sizes = add(commands.compare_sample_sizes, "train", "test")
    sizes.add_argument(
        "--fractions", nargs="+", type=float, default=SAMPLE_FRACTIONS.values()
    )
    sizes.add_argument("--family", choices=FAMILIES, default="logistic_regression")


def _add_inference(add: AddCommand) -> None:
    detect = add(commands.detect, "input", "output")
    _add_detector_options(detect, DETECTORS)
    trial = detect.add_mutually_exclusive_group()
    trial.add_argument("--limit", type=int, help="a trial run on this many rows")
    trial.add_argument(
        "--fraction", type=float, help="a trial run on this share of each class"
    )
    detect.add_argument(
        "--batches", type=int, default=1, help="a stopped run resumes by batch"
    )

    add(commands.rescore, "test", "trained")
    add(commands.classify, "raw", "trained", "output")
    add(commands.embed, "train", "test", "output")
    annotate = add(commands.annotate, "test", "output")
    annotate.add_argument(
        "--name",
        required=True,
        choices=[rule.model for rule in RULES],
        help="the kind of answers",
    )
    annotate.add_argument(
        "--candidate-labels",
        nargs="+",
        default=(),
        help="use an entailment model zero-shot",
    )


def _add_reports(add: AddCommand) -> None:
    add(commands.metrics, "predictions", "output")
    add(commands.evaluate, "predictions", "output")
    add(commands.previews, "predictions", "output")
    add(commands.report, "pattern", "output")
    add(commands.leaderboard, "pattern", "output")

    query = add(commands.query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "tables", help="a folder that holds each table as <table>.parquet"
    )
    query.add_argument(
        "--output", metavar="PATH", help="store the whole result as Parquet"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.formatter_class = RawDescriptionHelpFormatter
    summaries = (
        f"  {name}\n      {run.__doc__.splitlines()[0]}"
        for name, run in QUERIES.items()
    )
    query.epilog = "\n".join(["queries:", *summaries])


def _add_streams(add: AddCommand) -> None:
    stream = add(commands.stream, "landing", "output")
    stream.add_argument("--table", required=True, choices=commands.STREAMS)
    _add_csv_options(stream)
    scores = add(commands.stream_scores, "landing", "output")
    _add_detector_options(scores, TEXT_DETECTORS)
    for command in (stream, scores):
        command.add_argument(
            "--interval",
            help="such as '1 minute'; without it, work off what has landed and end",
        )


def _add_csv_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--by-position",
        action="store_true",
        help="read six standard columns, whatever the header",
    )


def _add_detector_options(command: ArgumentParser, names: Iterable[str]) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--detector", choices=names)
    source.add_argument(
        "--saved", metavar="PATH", help="reuse the detector of this earlier output"
    )
    command.add_argument(
        "--threshold", type=float, help="the category score that flags a song"
    )


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _skip_gram(text: str) -> SkipGram:
    return SkipGram(
        **{key: int(value) for key, value in map(_setting, text.split(","))}
    )


def _parameter(text: str) -> tuple[str, object]:
    """A setting whose value is read as JSON, or else as a plain word."""
    key, value = _setting(text)
    try:
        return key, json.loads(value)
    except ValueError:
        return key, value
