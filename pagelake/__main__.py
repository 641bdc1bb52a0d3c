"""Entry point for `python -m pagelake`."""

from pagelake.cli import main

if __name__ == "__main__":
    main()
