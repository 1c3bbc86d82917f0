"""Entry point for ``python -m civitide``."""

from civitide.cli import main

main()
