"""Entry point for ``python -m cabtally``."""

from cabtally.cli import main

if __name__ == "__main__":
    main()
