"""Call an external text model from the executors through a chat completions HTTP API."""

import json
import math
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.shipping import register_pickle_by_value
from callyield.sources.replies import REPLY_TIMEOUT_SECONDS

register_pickle_by_value(__name__)

URL_SETTING = "spark.callyield.textModel.url"
NAME_SETTING = "spark.callyield.textModel.name"
API_KEY_ENV_VAR = "CALLYIELD_TEXT_MODEL_KEY"
CALLS_PER_TASK = 8

Reply = tuple[int | None, str | None]
NO_REPLY: Reply = (None, None)


@dataclass(frozen=True)
class TextModelClient:
    """A chat completions client. The API key is read from the executor environment to keep it out of plans and logs."""

    url: str
    name: str
    max_tokens: int = 200
    temperature: float = 0.4
    limit_seconds: float = REPLY_TIMEOUT_SECONDS

    def __call__(self, prompt: str) -> Reply:
        """Send the prompt and return the HTTP status and body. Both are None on a timeout or connection error."""
        deadline = time.monotonic() + self.limit_seconds
        try:
            with urllib.request.urlopen(
                self._request(prompt), timeout=self.limit_seconds
            ) as response:
                body = b""
                while time.monotonic() <= deadline and (chunk := response.read1()):
                    body += chunk
                return (
                    (response.status, body.decode(errors="replace"))
                    if time.monotonic() <= deadline
                    else NO_REPLY
                )
        except urllib.error.HTTPError as http_error:
            return http_error.code, None
        except (OSError, HTTPException):
            return NO_REPLY

    def _request(self, prompt: str) -> urllib.request.Request:
        payload = {
            "model": self.name,
            "messages": [{"role": "user", "content": prompt}],
            "max_tokens": self.max_tokens,
            "temperature": self.temperature,
        }
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.getenv(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        return request


def get_configured_text_model(spark: SparkSession) -> TextModelClient | None:
    """Build a client from the session config, or return None if no URL is configured."""
    url = spark.conf.get(URL_SETTING, None)
    return TextModelClient(url, spark.conf.get(NAME_SETTING)) if url else None


def with_replies(
    prompts: DataFrame, client: Callable[[str], Reply] | None, max_calls: int
) -> DataFrame:
    """Send each ``prompt`` and add the reply's ``http_status`` and ``body``. Both are null if ``client`` is None.

    The partition count is limited so that at most ``max_calls`` requests run concurrently across all tasks. Each
    evaluation of the result resends the prompts, so write it once and read it back.
    """
    if max_calls < 1:
        raise ValueError("max_calls must be positive")
    num_partitions = math.ceil(max_calls / CALLS_PER_TASK)
    if client is None:
        return prompts.withColumns(
            {"http_status": F.lit(None).cast("int"), "body": F.lit(None).cast("string")}
        )

    @F.arrow_udf("struct<http_status: int, body: string>")
    def send_prompts(prompt_batch: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(max_calls // num_partitions) as pool:
            replies = list(pool.map(client, prompt_batch.to_pylist()))
        return pa.array(
            replies, pa.struct([("http_status", pa.int32()), ("body", pa.string())])
        )

    replies_df = prompts.repartition(num_partitions).withColumn(
        "_reply", send_prompts.asNondeterministic()("prompt")
    )
    return replies_df.select(*prompts.columns, "_reply.*")
