"""Score loans for default risk, and retrain, compare and promote models on Spark.

Each command prints its result as one line of JSON. The exit status is 0 on success, 1 if the job
failed, 3 if the model is below its quality threshold, and 4 if quality could not be checked.
"""

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from riskloom.cli.commands import COMMANDS
from riskloom.cli.options import Invocation, build_shared_parser
from riskloom.errors import JobError
from riskloom.runtime import build_session

FAILED, ALERT, UNCHECKED = 1, 3, 4

_EXIT_STATUS = {"alert": ALERT, "no_border": UNCHECKED, "no_auc": UNCHECKED}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            name, parents=[build_shared_parser()], help=help_text, description=help_text
        )
        for flag, kwargs in command.options.items():
            subparser.add_argument(f"--{flag.replace('_', '-')}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session(f"riskloom {options.command}", dict(options.conf))
    try:
        result = COMMANDS[options.command].run(Invocation(spark, options))
    except JobError as error:
        print(f"riskloom {options.command}: {error}", file=sys.stderr)
        return FAILED
    print(json.dumps(result, default=str))
    return _EXIT_STATUS.get(result.get("status"), 0)
