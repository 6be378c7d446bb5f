"""Online training of a saved network on a stream of completed stays."""

import math
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from stayspark.learning.epochs import TrainingSettings, loss_totals, run_epochs
from stayspark.learning.merging import TrainingState
from stayspark.learning.model import Model
from stayspark.learning.runs import Run
from stayspark.learning.shards import Shards
from stayspark.learning.training import all_for_training
from stayspark.streaming.batches import StreamJob


def build_training_job(
    df: DataFrame,
    key_col: str,
    label_col: str,
    model: Model,
    settings: TrainingSettings,
    run: Run,
) -> StreamJob:
    """Build a job that trains one epoch of ``run`` per micro-batch and saves the model after each.

    Each batch is evaluated before it is used for training, so the recorded validation loss is
    always measured on unseen rows. A restart needs only the last history row and its checkpointed
    state, and skips any replayed batch that is already in the history.
    """
    run.begin({"started_from": model.name, "settings": asdict(settings)})
    last_record = run.last_finished()
    state = (
        run.load_state(last_record)
        if last_record
        else TrainingState.fresh(model.network)
    )
    last_epoch = last_record.epoch if last_record else 0

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal state, last_epoch
        epoch, network = batch_id + 1, state.network
        if epoch <= last_epoch:
            return
        dataset = all_for_training(batch_df, key_col, label_col, model)
        with Shards(dataset, settings.shard_rows, settings.shards) as shards:
            if not (n_rows := shards.n_train):
                return
            unpack, loss = shards.packing.unpacker(), settings.loss
            val_metrics = shards.total(
                lambda shard: {
                    "losses": loss_totals(network, unpack, shard.train, loss) / n_rows
                }
            )
            [result] = run_epochs(shards, model.inputs, state, settings, [epoch])
        val_loss, mse = val_metrics["losses"].tolist()
        record = run.record(
            epoch, n_rows, n_rows, result.train_loss, val_loss, math.sqrt(mse)
        )
        updated_model = replace(model, name=run.run_id, network=result.state.network)
        updated_model.save(run.epoch_model_path(record))
        run.finish_epoch(record, result.state)
        state, last_epoch = result.state, epoch

    return StreamJob(
        df.writeStream.foreachBatch(process_batch), run.folder, run.history
    )


def load_latest_model(run: Run) -> Model | None:
    """Load the model from the last batch completed by a ``build_training_job`` job, if any."""
    last_record = run.last_finished()
    return Model.load(run.epoch_model_path(last_record)) if last_record else None
