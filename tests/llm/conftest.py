from hypothesis import HealthCheck, settings

# Generate deterministic examples. Disable time limits because Spark may be busy on the same machine.
settings.register_profile(
    "steady",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")
