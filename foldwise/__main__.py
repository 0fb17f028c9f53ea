"""Run a job from the command line: `python -m foldwise <job> <data_dir>`."""

from collections.abc import Sequence

from foldwise.command import run_command
from foldwise.plans.catalog import discover_all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_command("foldwise", discover_all_jobs(), argv)


if __name__ == "__main__":
    main()
