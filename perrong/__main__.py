"""``python -m perrong JOB --root FOLDER ...``: run one job (see perrong.cli)."""

from perrong.cli import main

if __name__ == "__main__":
    main()
