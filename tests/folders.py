"""Where the tables for the tests lie: in the folder that TEST_DATA_DIR names."""

import os


def table_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
