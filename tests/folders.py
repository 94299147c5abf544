"""Where the tests find their tables."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]
