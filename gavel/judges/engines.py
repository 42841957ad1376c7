"""Adapters from inference engines to the judge backend interface.

Each adapter imports its engine only when the factory runs on an executor, so the library
imports without the engines installed. An engine sees only the GPUs given to its task
(:func:`gavel.judges.task_gpus`).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from gavel.judges import Generation, GenerationSettings, task_gpus


def show_gpus(gpus: list[str]) -> None:
    """Let this process see only the given GPUs. An engine looks once, so a worker can't change them."""
    wanted, now = ",".join(gpus), os.environ.get("GAVEL_GPUS")
    if not wanted or wanted == now:
        return
    if now is not None:
        raise RuntimeError(f"this worker already uses GPU {now}, not {wanted}: set spark.python.worker.reuse to false")
    os.environ["GAVEL_GPUS"] = os.environ["CUDA_VISIBLE_DEVICES"] = wanted


def _split_revision(model: str) -> tuple[str, str | None]:
    """``name@revision`` -> (name, revision)."""
    if "@" in model:
        name, revision = model.split("@", 1)
        return name, revision
    return model, None


@dataclass(frozen=True)
class VllmFactory:
    """Batched generation with vLLM: one engine per worker, prompts sent a group at a time."""

    model: str
    tensor_parallel_size: int = 1
    max_num_batched_tokens: int = 4096

    @property
    def cache_key(self):
        return ("vllm", self.model, self.tensor_parallel_size)

    def __call__(self):
        show_gpus(task_gpus())
        import vllm

        name, revision = _split_revision(self.model)
        engine = vllm.LLM(name, revision=revision, tensor_parallel_size=self.tensor_parallel_size,
                          max_num_batched_tokens=self.max_num_batched_tokens)
        return _VllmJudge(engine)


class _VllmJudge:
    def __init__(self, engine):
        self.engine = engine

    def generate(self, prompts, settings: GenerationSettings):
        import vllm

        params = vllm.SamplingParams(
            presence_penalty=settings.presence_penalty,
            frequency_penalty=settings.frequency_penalty,
            temperature=settings.temperature,
            top_p=settings.top_p,
            top_k=settings.top_k,
            max_tokens=settings.max_reply_tokens,
        )
        outputs = self.engine.generate(prompts, sampling_params=params, use_tqdm=False)
        return [Generation(o.outputs[0].text, bool(o.finished)) for o in outputs]


@dataclass(frozen=True)
class TransformersFactory:
    """Row-wise generation with Hugging Face transformers: one model replica per worker."""

    model: str

    @property
    def cache_key(self):
        return ("transformers", self.model)

    def __call__(self):
        show_gpus(task_gpus())
        import torch
        from transformers import AutoModelForCausalLM, AutoTokenizer

        name, revision = _split_revision(self.model)
        device = "cuda" if torch.cuda.is_available() else "cpu"
        tokenizer = AutoTokenizer.from_pretrained(name, revision=revision)
        model = AutoModelForCausalLM.from_pretrained(name, revision=revision).to(device)
        return _TransformersJudge(tokenizer, model, device)


class _TransformersJudge:
    def __init__(self, tokenizer, model, device):
        self.tokenizer, self.model, self.device = tokenizer, model, device

    def generate(self, prompts, settings: GenerationSettings):
        out = []
        for prompt in prompts:
            ids = self.tokenizer(prompt, return_tensors="pt").to(self.device)
            budget = settings.token_budget - ids["input_ids"].shape[1]
            if budget <= 0:
                raise ValueError("prompt does not fit the judge's sequence limit")
            limit = min(settings.max_reply_tokens, budget)
            gen = self.model.generate(
                **ids, do_sample=True, temperature=settings.temperature, top_p=settings.top_p,
                top_k=settings.top_k, repetition_penalty=settings.repetition_penalty,
                max_new_tokens=limit,
            )
            new = gen[0][ids["input_ids"].shape[1]:]
            finished = bool(len(new) < limit or new[-1].item() == self.tokenizer.eos_token_id)
            out.append(Generation(self.tokenizer.decode(new, skip_special_tokens=True), finished))
        return out
