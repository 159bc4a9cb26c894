"""CLI entry point: ``python -m skyledger`` or ``spark-submit skyledger/__main__.py``."""

from skyledger.cli import main

if __name__ == "__main__":
    main()
