"""Run small jobs concurrently, since most of their runtime is Spark query planning."""

from concurrent.futures import ThreadPoolExecutor


def submit_selected_jobs(request, jobs, spark, data_dir):
    """Yield Arrow table futures keyed by each selected test's ``name``. Use as a fixture body."""
    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in dependent_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(_run_job, jobs[name], spark, data_dir) for name in job_names
    }
    pool.shutdown(cancel_futures=True)


def _run_job(job, spark, data_dir):
    return job(spark, data_dir).toArrow()
