from hypothesis import HealthCheck, settings

# Disable timing checks: background Spark activity makes example run times unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")
