"""Check that Spark's storage configuration propagates to tasks. No object store is contacted."""

from millrace.frames import map_objects
from millrace.storage import TaskFileSystem

# Dummy endpoints and credentials.
S3A_SETTINGS = {
    "fs.s3a.endpoint": "store.example:9000",
    "fs.s3a.endpoint.region": "region-1",
    "fs.s3a.path.style.access": "true",
    "fs.s3a.connection.ssl.enabled": "false",
    "fs.s3a.access.key": "any-key",
    "fs.s3a.secret.key": "any-secret",
    "fs.s3a.bucket.special.endpoint": "other.example",
    "fs.s3a.bucket.special.access.key": "special-key",
}


def test_task_client_uses_session_endpoint_and_credentials(spark):
    session = spark.newSession()
    for name, value in S3A_SETTINGS.items():
        session.conf.set(name, value)
    task_fs = TaskFileSystem(session)

    def describe_client(uri):
        client, path = task_fs.resolve(uri)
        (options,) = client.__reduce__()[1]
        option_names = (
            "endpoint_override",
            "scheme",
            "region",
            "access_key",
            "secret_key",
        )
        return ([path, *map(options.get, option_names)],)

    uris_df = spark.sql(
        "VALUES ('s3a://plain/a b.csv'), ('s3a://special/c') AS uris(uri)"
    )
    assert dict(
        map_objects(uris_df, describe_client, ["uri"], "client array<string>").collect()
    ) == {
        "s3a://plain/a b.csv": [
            "plain/a b.csv",
            "store.example:9000",
            "http",
            "region-1",
            "any-key",
            "any-secret",
        ],
        "s3a://special/c": [
            "special/c",
            "other.example",
            "http",
            "region-1",
            "special-key",
            "any-secret",
        ],
    }
