import os
import re

from snaplog.llm.memory import release_memory


def resident_mb():
    with open("/proc/self/status") as status:
        return int(re.search(r"VmRSS:\s+(\d+)", status.read())[1]) / 1024


def test_freed_strings_leave_the_process():
    strings = [os.urandom(2000) for _ in range(50_000)]
    last = os.urandom(2000)
    full = resident_mb()
    del strings
    release_memory()
    assert len(last) == 2000 and full - resident_mb() > 60
