"""``python -m marketlens <area>.<job> --base-dir ... --output ...``: run one job."""

from marketlens.cli import main

main()
