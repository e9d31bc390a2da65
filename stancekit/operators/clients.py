"""A model client for OpenAI-compatible chat-completion endpoints.

Uses only the standard library, so executors need no extra packages.  The
API key is read from an environment variable on the executor when the client
is created, never shipped with the job.
"""

from __future__ import annotations

import json
import os
import urllib.request
from dataclasses import dataclass


@dataclass(frozen=True)
class ChatCompletionsClient:
    """Picklable client factory: ``ChatCompletionsClient(...)()`` returns ``prompt -> reply``."""

    base_url: str
    model: str
    api_key_env: str = "OPENAI_API_KEY"
    temperature: float | None = None
    timeout: float = 60.0

    def __call__(self):
        key = os.environ.get(self.api_key_env, "")
        url = self.base_url.rstrip("/") + "/chat/completions"

        def complete(prompt: str) -> str:
            body = {"model": self.model, "messages": [{"role": "user", "content": prompt}]}
            if self.temperature is not None:
                body["temperature"] = self.temperature
            req = urllib.request.Request(
                url,
                data=json.dumps(body).encode("utf-8"),
                headers={"Content-Type": "application/json", "Authorization": f"Bearer {key}"},
            )
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                payload = json.loads(resp.read().decode("utf-8"))
            return payload["choices"][0]["message"]["content"]

        return complete
