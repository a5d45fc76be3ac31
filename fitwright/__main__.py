"""Entry point for ``python -m fitwright`` and ``spark-submit``."""

from fitwright.cli import main

if __name__ == "__main__":
    main()
