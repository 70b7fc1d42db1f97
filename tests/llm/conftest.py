import os

# Python workers import the library too, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), *filter(None, [os.environ.get("PYTHONPATH")])]
)
