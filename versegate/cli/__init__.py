"""Command-line interface. Each job is a subcommand that takes its input and output paths."""

import logging
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException

from versegate.cli.parser import build_parser
from versegate.plans.resources import RESOURCE_PATHS, Resources
from versegate.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job. Return exit code 1 on missing or invalid input or a failed stream."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("versegate").setLevel(logging.INFO)

    spark = build_session(f"versegate {args.job}", args.master, dict(args.conf))
    resource_fields = (*RESOURCE_PATHS, "dimension", "max_tokens", "skip_gram")
    try:
        args.run(
            Resources(spark, **{name: getattr(args, name) for name in resource_fields}),
            args,
        )
    except (FileNotFoundError, ValueError, StreamingQueryException) as error:
        log.error("%s", error)
        return 1
    return 0
