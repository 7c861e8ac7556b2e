import pickle
import subprocess
import sys
from types import SimpleNamespace

import numpy as np

from curbcast.llm.multi_index import MultiIndex
from curbcast.llm.sharing import broadcast


def test_broadcast_value_deserializes_without_package_installed(tmp_path):
    spark = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    payload = broadcast(spark, MultiIndex(np.zeros((1, 2)), np.zeros((1, 3))))
    worker_script = "import pickle, sys; sys.modules['curbcast'] = None; print(pickle.load(sys.stdin.buffer).width)"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=payload, cwd=tmp_path
        ).strip()
        == b"5"
    )
