"""Entry point for ``python -m hopweave``. This file can also be passed to ``spark-submit``."""

from hopweave.cli import main

if __name__ == "__main__":
    main()
