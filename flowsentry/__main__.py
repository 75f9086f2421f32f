"""Entry point for ``python -m flowsentry`` and ``spark-submit``."""

from flowsentry.cli import main

if __name__ == "__main__":
    main()
