"""Command-line interface for running jobs manually or from a scheduler.

A command prints its result as one line of JSON, and its exit code can be used for alerting.
"""

import json
from collections.abc import Sequence

from tillbook.cli.arguments import parse_arguments
from tillbook.plans.audit import LoadRejectedError

SUCCESS = 0
CHECKS_FAILED = 3
LOAD_REJECTED = 4


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = parse_arguments(argv)
    try:
        result = arguments.command(arguments)
    except LoadRejectedError as error:
        print(json.dumps({"refused": error.issues}))
        return LOAD_REJECTED
    if result:
        print(json.dumps(result, default=str))
    return SUCCESS if result.get("passed", True) else CHECKS_FAILED
