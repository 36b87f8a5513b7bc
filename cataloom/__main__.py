"""Entry point for `python -m cataloom` and `spark-submit`."""

from cataloom.cli import main

main()
