"""Packing, checked by putting all pieces together again."""

import os
import zlib

import numpy as np
import pytest

from eventlake.llm import packing


def test_cuts():
    for n in range(0, 5000, 7):
        cut = packing.cut_lengths(n)
        assert sum(cut) == n and all(0 < x <= 2048 for x in cut)
