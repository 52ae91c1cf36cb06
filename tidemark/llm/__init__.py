"""Preparation of text corpora for training language models."""

import sys

from ..session import ship_by_value

# Executors may not have this package; its functions travel with their code.
ship_by_value(sys.modules[__name__])
