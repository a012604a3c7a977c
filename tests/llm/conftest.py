import os

# Tasks run side by side, so each keeps to one thread.
os.environ.setdefault("OMP_NUM_THREADS", "1")
