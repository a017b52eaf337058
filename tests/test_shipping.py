"""The streaming counter's function reaches Python workers by value:
it loads and runs in a process that cannot import this package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark import cloudpickle

from switchboard.streaming import repeats


def test_counter_function_loads_without_the_package():
    cloudpickle.register_pickle_by_value(repeats)
    fn = repeats.count_preceding
    folder = tempfile.mkdtemp(prefix="shipping-")
    path = os.path.join(folder, "fn.pkl")
    with open(path, "wb") as f:
        f.write(cloudpickle.dumps(fn))
    # Made-up calls: one customer, whose third call has two earlier ones in range.
    script = (
        "import pickle, pandas as pd\n"
        f"fn = pickle.load(open({path!r}, 'rb'))\n"
        "cols = ['customer_id', 'end_ms', 'arrival_us', 'topic', 'kafka_partition', 'kafka_offset']\n"
        "calls = pd.DataFrame([['C', 1000, 1, 't', 0, 1], ['C', 2000, 2, 't', 0, 2], ['C', 3000, 3, 't', 0, 3]], columns=cols)\n"
        "print(int(fn(calls, 60000)[2]))\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=folder, env=env, capture_output=True, text=True, timeout=120)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip() == "2"
