"""Entry point for ``python -m hubsync`` and for spark-submit."""

from hubsync.cli import main

if __name__ == "__main__":
    main()
