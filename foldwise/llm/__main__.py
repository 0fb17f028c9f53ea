"""Run a corpus job from the command line: `python -m foldwise.llm <job> <data_dir>`."""

from collections.abc import Sequence

from foldwise.command import run_command
from foldwise.llm import queries
from foldwise.plans.catalog import discover_module_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_command("foldwise.llm", discover_module_jobs(queries), argv)


if __name__ == "__main__":
    main()
