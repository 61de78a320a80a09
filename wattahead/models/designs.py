"""Neural network architectures and their training hyperparameters."""

import math
from dataclasses import dataclass, replace

from wattahead.domain import MODEL_SELECTION_REGION, REGIONS


@dataclass(frozen=True)
class Layer:
    """A ``dense``, causal ``conv``, ``pool`` or ``gru`` layer.

    ``slope`` is the leaky ReLU negative slope: 0 gives a ReLU and 1 gives a linear activation.
    """

    kind: str
    units: int = 0
    slope: float = 1.0
    dropout: float = 0.0
    width: int = 1
    state_dropout: float = 0.0


@dataclass(frozen=True)
class StepDecay:
    """A schedule that multiplies the learning rate by ``drop`` at intervals of ``every`` epochs."""

    drop: float = 0.5
    every: int = 15

    def rate(self, initial_rate: float, epoch: int) -> float:
        """Return the learning rate for a zero-based epoch."""
        return initial_rate * self.drop ** ((1 + epoch) // self.every)


@dataclass(frozen=True)
class Design:
    """A shared ``trunk``, one ``head`` per region, and optional ``merged`` layers combining them."""

    trunk: tuple[Layer, ...]
    head: tuple[Layer, ...]
    learning_rate: float
    batch_size: int
    epochs: int
    regions: tuple[str, ...] = REGIONS
    merged: tuple[Layer, ...] = ()
    shuffle: bool = False
    decay: StepDecay | None = None
    # Output scale, in price standard deviations per unit of network output.
    output_spread: float = 1.0
    # Inputs beyond roughly this many standard deviations are scaled logarithmically.
    input_knee: float = 2.0
    seed: int = 42

    def sized(
        self, width: float = 1.0, epochs: int | None = None, min_units: int = 1
    ) -> "Design":
        """Return a copy with hidden units scaled by ``width``, optionally overriding ``epochs``."""

        def scale_layers(layers: tuple[Layer, ...]) -> tuple[Layer, ...]:
            sizes = [
                max(math.ceil(x.units * width), min(x.units, min_units)) for x in layers
            ]
            return tuple(
                replace(layer, units=units) for layer, units in zip(layers, sizes)
            )

        return replace(
            self,
            trunk=scale_layers(self.trunk),
            head=scale_layers(self.head[:-1]) + self.head[-1:],
            merged=scale_layers(self.merged[:-1]) + self.merged[-1:],
            epochs=epochs or self.epochs,
        )

    def rate(self, epoch: int) -> float:
        """Return the learning rate for an epoch."""
        return (
            self.decay.rate(self.learning_rate, epoch)
            if self.decay
            else self.learning_rate
        )


def dense(units: int, slope: float = 1.0, dropout: float = 0.0) -> Layer:
    """Create a fully connected layer over all positions and channels."""
    return Layer("dense", units, slope, dropout)


def conv(filters: int, kernel_size: int, slope: float, dropout: float = 0.0) -> Layer:
    """Create a causal convolution layer over the ordered inputs of one row."""
    return Layer("conv", filters, slope, dropout, kernel_size)


def _dense_block(
    units: tuple[int, int, int], dropout: float, then_drop: float = 0.0
) -> tuple:
    return (
        dense(units[0], 0, dropout),
        dense(units[1], 0),
        dense(units[2], 0.03, then_drop),
    )


POOL = Layer("pool")

# Layer sizes, slopes, dropout rates and Adam settings for the four production networks.
GRU = Design(
    trunk=(Layer("gru", 384, slope=0, dropout=0.2, state_dropout=0.4),),
    head=(dense(1),),
    learning_rate=0.001,
    batch_size=72,
    epochs=26,
    regions=(MODEL_SELECTION_REGION,),
    shuffle=True,
    # Hidden state values are small, so a larger output scale reduces the epochs needed to converge.
    output_spread=10.0,
)
CONV = Design(
    trunk=(conv(128, 5, 0.01), POOL),
    head=(
        *(conv(32, 3, 0.01, 0.2), POOL, conv(32, 3, 0.01, 0.2)),
        *(dense(32, 0.03, 0.2), dense(16, 0.03), dense(1)),
    ),
    learning_rate=0.002,
    batch_size=72,
    epochs=163,
)
CONV_SINGLE = Design(
    trunk=(conv(256, 5, 0.01), POOL),
    head=(
        *(layer for n in (128, 64, 64, 32) for layer in (conv(n, 3, 0.01, 0.1), POOL)),
        *(dense(64, 0.03, 0.2), dense(32, 0.03), dense(1)),
    ),
    learning_rate=0.002,
    batch_size=72,
    epochs=186,
    regions=(MODEL_SELECTION_REGION,),
)
DENSE = Design(
    trunk=(dense(1024, 0),),
    head=_dense_block((512, 256, 128), 0.1)
    + _dense_block((128, 64, 32), 0.1)
    + _dense_block((64, 32, 1), 0.1),
    learning_rate=0.0024,
    batch_size=96,
    epochs=23,
)

# Alternative architectures, each using the training settings of its production counterpart.
CONV_WIDE = replace(
    CONV,
    trunk=(conv(256, 5, 0.001),),
    head=(conv(128, 3, 0.01, 0.15), dense(256, 0.01, 0.15), dense(64, 0.01), dense(1)),
)
CONV_RELU = replace(
    CONV,
    trunk=(conv(256, 5, 0.03),),
    head=(
        *(conv(64, 5, 0.03, 0.4), conv(128, 5, 0.03)),
        *(dense(512, 0, 0.4), dense(64, 0), dense(1, 0)),
    ),
)
CONV_MERGED = replace(CONV, merged=(dense(32, 0), dense(len(REGIONS))))
DENSE_DROPOUT = replace(
    DENSE,
    head=(
        *_dense_block((512, 256, 128), 0.4, then_drop=0.4),
        *_dense_block((128, 64, 32), 0.4),
        *_dense_block((16, 8, 1), 0.4),
    ),
)

DESIGNS = {"gru": GRU, "conv": CONV, "conv_single": CONV_SINGLE, "dense": DENSE}
ALTERNATIVE_DESIGNS = {
    "conv_wide": CONV_WIDE,
    "conv_relu": CONV_RELU,
    "conv_merged": CONV_MERGED,
    "dense_dropout": DENSE_DROPOUT,
}
