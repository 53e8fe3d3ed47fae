"""Run a corpus job: ``python -m wardflow.llm <job> --data DIR [--output DIR] [--set NAME=VALUE ...]``."""

from wardflow.cli import main
from wardflow.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
