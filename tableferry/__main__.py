"""The command line: ``python -m tableferry job.properties name=value,...``, or via spark-submit."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from tableferry.errors import SettingsError
from tableferry.plans.job import IncompleteJob
from tableferry.plans.launch import launch
from tableferry.session import build_session

EXIT_DATASETS_FAILED = 1
EXIT_BAD_SETTINGS = 2


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        "tableferry", description="Run the job in a settings file."
    )
    parser.add_argument("settings", help="path or URI of a properties file")
    parser.add_argument(
        "variables", nargs="?", default="", help="run variables: name=value,..."
    )
    parser.add_argument(
        "--overlay",
        action="append",
        default=[],
        metavar="FILE",
        help="a further properties file that overrides the first, such as mounted credentials",
    )
    args = parser.parse_args(argv)

    with build_session() as spark:
        try:
            print(launch(spark, args.settings, args.variables, args.overlay))
        except SettingsError as error:
            print(f"tableferry: {error}", file=sys.stderr)
            return EXIT_BAD_SETTINGS
        except IncompleteJob as error:
            print(f"tableferry: {error}", file=sys.stderr)
            return EXIT_DATASETS_FAILED
    return 0


if __name__ == "__main__":
    sys.exit(main())
