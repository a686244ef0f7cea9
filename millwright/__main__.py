"""Entry point for running a job with `python -m millwright` or `spark-submit`."""

from millwright.cli import main

if __name__ == "__main__":
    main()
