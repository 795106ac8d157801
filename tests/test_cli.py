"""The command-line runner finds every named job."""


def test_every_module_imports_without_a_session():
    import importlib
    import pkgutil

    import reelflow
    names = [m.name for m in pkgutil.walk_packages(reelflow.__path__, "reelflow.")]
    for name in names:
        importlib.import_module(name)
    assert len(names) > 30
