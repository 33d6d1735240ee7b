"""Entry point for `python -m tremorlake` and for spark-submit."""

from tremorlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
