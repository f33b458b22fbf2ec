"""Run a job: ``python -m hazeflow <command>``, or ``spark-submit`` this file."""

from hazeflow.cli import main

if __name__ == "__main__":
    main()
